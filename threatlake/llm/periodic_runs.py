"""Find stretches of words that repeat periodically, and collapse each to its first period.

A run is a stretch of consecutive words in which words ``period`` apart are equal, at least two
periods and ``shortest`` words long, that no neighbouring word continues.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.llm.tokens import SPACE, STEP, mixed_bits, text_bytes, word_hashes

SHORTEST = 12
#: Random value of each byte; unlike in other word hashes, cases differ.
CASED_VALUES = np.where(SPACE, 0, np.random.default_rng(20240301).integers(1, 2 ** 63, 256, dtype=np.uint64))
#: Earlier places that a window of words may meet on average before anchors are compared instead.
MOST_EARLIER = 200
RESULT = pa.schema([
    ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.string())])
RESULT_TYPES = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

Runs = dict[tuple[int, int], int]  # (start, end) of a stretch to its smallest period


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive words."""
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        total = mixed_bits(total + words[k:k + len(total)]) * STEP
    return total


def repeated_places(keys: np.ndarray) -> np.ndarray:
    """Places whose key stands more than once, in order."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return np.sort(order[np.append(same, False) | np.append(False, same)])


def runs_of_lags(places: Iterable[int], keys: Iterable[int], width: int, shortest: int) -> Runs:
    """Runs of one text from its repeated windows of ``width`` words, in a single pass.

    Each window meets the earlier places of its like. Every distance (lag) is a diagonal that is
    active while one window after another matches; when it ends, it is a run if it is long enough.
    A run matches itself over at least half of ``shortest`` words, so windows of that width miss none,
    and the few that repeat are all that need to be looked at.
    """
    earlier: dict[int, list[int]] = {}
    active: dict[int, int] = {}  # lag to the place where its match began
    found: Runs = {}

    def ended(lags: dict[int, int], place: int) -> None:
        for lag, since in lags.items():
            start, end = since - lag, place + width
            if end - start >= max(shortest, 2 * lag):
                # Multiples of a period give the same stretch; the smallest counts.
                found[start, end] = min(lag, found.get((start, end), lag))

    last = -1
    for place, key in zip(places, keys):
        if place != last + 1:
            ended(active, last)
            active = {}
        before = earlier.setdefault(key, [])
        going_on = {place - other: active.pop(place - other, place) for other in before}
        ended(active, last)
        active = going_on
        before.append(place)
        last = place
    ended(active, last)
    return found


def runs_at_anchors(words: np.ndarray, shortest: int) -> Runs:
    """The same runs for texts where nearly all words repeat nearly everywhere.

    A run of some period holds a multiple of it that equals the word one period on. From there
    the match is followed both ways in steps of powers of two, so work grows as n log² n.
    """
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1]]
    while 2 << len(ranks) <= 2 * n and (1 << len(ranks)) <= n:
        step = 1 << (len(ranks) - 1)
        ranks.append(np.unique(ranks[-1][:-step] * n + ranks[-1][step:], return_inverse=True)[1])
    found: Runs = {}
    widest = (0, 0, 1)  # start, end and period of the longest run so far
    for period in range(1, n // 2 + 1):
        at = np.arange(0, n - period, period)
        if period % widest[2] == 0:  # within that run, multiples of its period tell nothing new
            at = at[(at < widest[0]) | (at + period >= widest[1])]
        at = at[ranks[0][at] == ranks[0][at + period]]
        if not len(at):
            continue
        first, end = at.copy(), at + period
        for k in reversed(range(len(ranks))):
            step, rank = 1 << k, ranks[k]
            right = np.flatnonzero(end + step <= n)
            right = right[rank[end[right] - period] == rank[end[right]]]
            end[right] += step
            left = np.flatnonzero(first >= step)
            left = left[rank[first[left] - step] == rank[first[left] - step + period]]
            first[left] -= step
        long = end - first >= max(shortest, 2 * period)
        for stretch in set(zip(first[long].tolist(), end[long].tolist())):
            found.setdefault(stretch, period)
            widest = max(widest, (*stretch, period), key=lambda run: run[1] - run[0])
    return found


def runs_of_texts(words: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST) -> dict[int, list[tuple[int, int, int]]]:
    """(start, length, period) of all runs, by start and period, for each text that has any.

    ``words`` are hashes; text k has those from ``bounds[k]`` to ``bounds[k + 1]``.
    """
    width = max(shortest // 2, 1)
    keys = windows(words, width)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:len(keys)] == text[len(text) - len(keys):]
    keys = np.where(inside, mixed_bits(keys + text[:len(keys)].astype(np.uint64) * STEP), np.arange(len(keys), dtype=np.uint64))
    places = repeated_places(keys)
    places = places[inside[places]]
    found = {}
    cuts = np.searchsorted(places, bounds)
    for k in np.flatnonzero(np.diff(cuts)):
        own = places[cuts[k]:cuts[k + 1]]
        counts = np.unique(keys[own], return_counts=True)[1].astype(float)
        if (counts * counts).sum() > 2 * MOST_EARLIER * len(own):
            runs = runs_at_anchors(words[bounds[k]:bounds[k + 1]], shortest)
        else:
            runs = runs_of_lags((own - bounds[k]).tolist(), keys[own].tolist(), width, shortest)
        if runs:
            found[int(k)] = sorted(((start, end - start, period) for (start, end), period in runs.items()),
                                   key=lambda run: (run[0], run[2]))
    return found


def without_repeats(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay if each run keeps its first period only."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def joined_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of the given words with one space between them; text k has words ``bounds[k]`` to ``bounds[k + 1]``."""
    ends = np.append(0, np.cumsum(lengths + 1))
    joined = np.full(ends[-1], 0x20, np.uint8)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[place + np.repeat(ends[:-1], lengths)] = data[place + np.repeat(starts, lengths)]
    # The space after the last word of each text goes.
    keep = np.ones(len(joined), bool)
    keep[ends[bounds[1:][np.diff(bounds) > 0]] - 1] = False
    offsets = ends[bounds] - np.append(0, np.cumsum(np.diff(bounds) > 0))
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined[keep])]).cast(pa.string())


def described(column: pa.Array, shortest: int) -> Iterator[pa.RecordBatch]:
    """Results for a column of texts, a few megabytes at a time."""
    for _, data, ends in text_bytes(column):
        words, bounds = word_hashes(data, ends, CASED_VALUES)
        runs = runs_of_texts(words, bounds, shortest)
        inside = np.append(~SPACE[data], False)
        borders = np.zeros(len(data) + 1, bool)
        borders[ends] = True
        starts = np.flatnonzero(inside[:-1] & (np.append(True, ~inside[:-2]) | borders[:-1]) if len(data) else inside[:-1])
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | borders[1:])) + 1
        stay = np.ones(len(words), bool)
        for k, own in runs.items():
            stay[bounds[k]:bounds[k + 1]] = without_repeats(bounds[k + 1] - bounds[k], own)
        kept = np.append(0, np.cumsum(stay))[bounds]
        named = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(k, ())] for k in range(len(ends) - 1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.diff(bounds), pa.int64()), pa.array(named, RESULT.field("runs").type),
                                          joined_words(data, starts[stay], (stops - starts)[stay], kept)], schema=RESULT)


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, n_words, ``runs`` (start, length, period; by start and period) and ``collapsed`` for every row of ``docs``.

    ``collapsed`` is the text with one space between words, without the words that any run holds
    after its first period. Words count from 0, and cases differ. Null, empty and blank texts have
    no words and no runs. Columns other than doc_id and text are ignored; repeated rows and ids
    come back as often as given.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in described(batch.column("text"), shortest):
                own = batch.column("doc_id").slice(done, part.num_rows)
                done += part.num_rows
                yield pa.RecordBatch.from_arrays([own, *part.columns], ["doc_id", *RESULT.names])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {ids}, {RESULT_TYPES}")
