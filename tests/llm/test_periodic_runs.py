"""Periodic runs against a search of all periods at all places, on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from threatlake.llm import periodic_runs


def all_runs(words: list[str], shortest: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(shortest, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words)
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in repeats)


def texts() -> list[str | None]:
    rng = random.Random(3)
    made = [None, "", " \n ", "a", "a b " * 30, "A a " * 9, "é x\t" * 7, "a " * 11, "a " * 12, "w " * 900]
    for _ in range(500):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 26])]) for _ in range(rng.randrange(1, 90))]
        start, period = rng.randrange(len(words)), rng.randrange(1, 30)
        words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)]
        made.append(rng.choice(["", " "]) + rng.choice([" ", "\n\n"]).join(words) + rng.choice(["", "\t"]))
    return made


@pytest.mark.parametrize("most_earlier", [200, -1])
def test_runs_equal_brute_force_by_lags_and_by_anchors(monkeypatch, most_earlier):
    monkeypatch.setattr(periodic_runs, "MOST_EARLIER", most_earlier)
    found = pa.Table.from_batches(periodic_runs.described(pa.array(texts()), 12)).to_pylist()
    assert [(r["n_words"], [tuple(run.values()) for run in r["runs"]], r["collapsed"]) for r in found] == [*map(expected, texts())]


def test_runs_of_odd_rows(spark):
    rows = [(i if i != 4 else None, t, "clash") for i, t in enumerate(texts()[:40])]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.periodic_runs(docs)
    assert found.columns == ["doc_id", "n_words", "runs", "collapsed"]
    assert sorted((r["doc_id"] or -1, r["collapsed"]) for r in found.collect()) == sorted(
        (i or -1, expected(t)[2]) for i, t, _ in [*rows, rows[5]])
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
