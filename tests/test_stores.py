"""Tables that jobs write: what is stored, how it is partitioned, and what empty periods leave."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from threatlake.plans import addresses, quality, urls, vulnerabilities
from threatlake.sources.landing import FEED_SCHEMAS, LANDING_COLUMNS

WRITERS = {
    "cve_records": (vulnerabilities.cve_records, None), "kev_records": (vulnerabilities.kev_records, None),
    "period_cves": (vulnerabilities.period_cves, "period"),
    "c2_snapshot_diff": (addresses.c2_snapshot_diff, "period"),
    "url_snapshot_diff": (urls.url_snapshot_diff, "period"), "quarantine": (quality.quarantine, "of_source"),
}


@pytest.mark.parametrize("name", WRITERS)
def test_returned_rows_are_stored_by_partition(spark, odd, tmp_path, name):
    job, part = WRITERS[name]
    returned = job(spark, odd, str(tmp_path))
    (run,) = os.listdir(tmp_path)
    folders = [f for f in os.listdir(tmp_path / run) if not f.startswith((".", "_"))]
    assert spark.read.parquet(str(tmp_path / run)).count() == returned.count() > 0
    assert part is None or folders and all(f.startswith(f"{part}=") for f in folders)


def test_backfill_writes_periods_without_rows(spark, tmp_path):
    # Two feeds made up for the test: one record in the last period, and an empty catalog.
    cve = FEED_SCHEMAS["cve_feed"]
    spark.createDataFrame([(1, 1, '{"id": "CVE-2026-0001", "published": "2026-03-01", "lastModified": "2026-03-01"}')],
                          "fetch_id bigint, pos bigint, body string").select(
        "fetch_id", F.to_timestamp(F.lit("2026-03-02 06:00:00")).alias("fetched_at"), "pos",
        F.from_json("body", cve.removeprefix("cve ")).alias("cve")
    ).write.parquet(f"{tmp_path}/in/cve_feed.parquet")
    spark.createDataFrame([], LANDING_COLUMNS + FEED_SCHEMAS["kev_feed"]).write.parquet(f"{tmp_path}/in/kev_feed.parquet")
    found = vulnerabilities.backfill_history(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [(r["period"], r["source"], r["cve_id"]) for r in found.collect()] == [(8, "cves", "CVE-2026-0001")]
    (run,) = os.listdir(tmp_path / "out")
    stored = spark.read.parquet(f"{tmp_path}/out/{run}")
    assert stored.select("of_source", "of_period").distinct().count() == 16
