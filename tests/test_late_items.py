"""History mended after late items, against rebuilding each period as of each run."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threatlake.plans import late_items
from threatlake.plans.tables import Tables


def as_of(t: Tables, source: str, day: dt.date) -> dict:
    """Rows of every period by key, built from what landed up to a day."""
    history = late_items.SOURCES[source]
    rows = late_items.period_rows(t, source).where((F.col("run_date") <= F.lit(day)) & (F.to_date("period_end") <= F.lit(day)))
    best: dict = {}
    for r in sorted(rows.collect(), key=lambda r: (r["fetched_at"], r["fetch_id"], r["pos"])):
        key = (r["period_end"], *[r[k] for k in history.keys])
        if key not in best or history.version and r[history.version] > best[key][history.version]:
            best[key] = r
    return {key: tuple(map(repr, (r[c] for c in history.columns))) for key, r in best.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repairs_equal_a_rebuild_for_every_run(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    found = late_items.late_repair(spark, folder, str(tmp_path)).collect()
    t = Tables(spark, folder)
    for source in ("cves", "posts"):
        history = late_items.SOURCES[source]
        expected, before = {}, {}
        for day in sorted(r["run_date"] for r in t.runs(history.feed).collect()):
            now = as_of(t, source, day)
            sizes = Counter(key[0] for key in now)
            added, changed = Counter(k[0] for k in now.keys() - before.keys()), Counter(
                k[0] for k in now.keys() & before.keys() if now[k] != before[k])
            for end in sizes:
                if end.date() < day and added[end] + changed[end]:
                    expected[day, end] = added[end], 0, changed[end], sizes[end]
            before = now
        assert {(r["run_date"], r["period_end"]): (r["added"], r["removed"], r["changed"], r["rows"])
                for r in found if r["source"] == source} == expected
        stored = {(r["period_end"], *[r[k] for k in history.keys]): tuple(map(repr, r))
                  for r in late_items.mended_history(spark, str(tmp_path), source).collect()}
        assert stored == before


def test_only_what_landed_since_is_written(spark, small, tmp_path):
    """The catalog lands in two parts; the second run adds what is new and a third one nothing."""
    feed, landing, store = spark.read.parquet(f"{small}/kev_feed.parquet"), tmp_path / "landing", str(tmp_path / "store")
    folder = f"{landing}/kev_feed.parquet"
    for part in (F.col("fetched_at") < "2026-04-01", F.col("fetched_at") >= "2026-04-01"):
        feed.where(part).coalesce(1).write.mode("append").parquet(folder)
        late_items.mend_history(Tables(spark, str(landing)), "kev", store)
    files = sum(len(names) for _, _, names in os.walk(store))
    late_items.mend_history(Tables(spark, str(landing)), "kev", store)
    assert sum(len(names) for _, _, names in os.walk(store)) == files
    late_items.mend_history(Tables(spark, small), "kev", f"{store}-whole")
    rows = [sorted(late_items.mended_history(spark, base, "kev").collect(), key=repr) for base in (store, f"{store}-whole")]
    assert rows[0] == rows[1] and rows[0]
    repairs = [sorted(spark.read.parquet(f"{base}/repairs").collect(), key=repr) for base in (store, f"{store}-whole")]
    assert repairs[0] == repairs[1]
