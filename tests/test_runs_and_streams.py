"""Run log, history, indicators over weeks, and streams whose files land late.

The rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from threatlake.plans import addresses, indicators, report, runs, urls, vulnerabilities
from threatlake.plans.tables import Tables
from threatlake.sources.landing import FEED_SCHEMAS, LANDING_COLUMNS
from threatlake.streaming import activity, alerts, snapshots


def land(spark, folder, table: str, rows: list[tuple]) -> None:
    """Add one file with (fetch_id, fetched_at, pos, ...) rows to a landed table."""
    spark.createDataFrame(rows, LANDING_COLUMNS + FEED_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(
        f"{folder}/{table}.parquet")


def at(month: int, day: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2026, month, day, hour)


def test_health_counts_the_last_attempt_of_a_day(spark, tmp_path):
    steps = [(1, at(1, 5), "fetch", "kev_feed", "failed:timeout: 30 s"), (1, at(1, 5), "report", "json", "ok"),
             (2, at(1, 5, 9), "fetch", "kev_feed", "ok"),
             (3, at(1, 12), "fetch", "kev_feed", "failed:timeout: 30 s"), (3, at(1, 12), "report", "json", "ok"),
             (4, at(1, 19), "fetch", "cve_feed", None), (4, at(1, 19), "report", "json", "failed:disk"),
             (5, at(1, 26), "fetch", "lookups", "skipped:not due"), (5, at(1, 26), "report", "json", "ok")]
    land(spark, tmp_path, "run_steps", [(f, t, i, *rest, 1.0) for i, (f, t, *rest) in enumerate(steps)])
    for table in runs.SOURCE_TABLES:
        land(spark, tmp_path, table, [])
    land(spark, tmp_path, "cidr_lines", [(9, at(1, 12), 0, "; a comment")])
    health = {r["run_date"].day: (r["health"], r["failed_sources"]) for r in runs.run_health(spark, str(tmp_path)).collect()}
    assert health == {5: ("success", []), 12: ("partial", ["kev_feed"]), 19: ("failed", ["cve_feed"]), 26: ("success", [])}
    status = {(r["run_date"].day, r["source"]): (r["status"], r["reason"])
              for r in runs.source_status(spark, str(tmp_path)).collect()}
    assert len(status) == 4 * len(runs.SOURCE_TABLES)
    assert status[5, "kev_feed"] == ("empty", None)
    assert status[12, "kev_feed"] == ("failed", "timeout: 30 s")
    assert status[12, "cidr_lines"] == ("landed", None)
    assert status[19, "cve_feed"] == ("failed", None)
    assert status[26, "lookups"] == ("skipped", "not due")
    assert status[26, "kev_feed"] == ("skipped", None)
    baselines = runs.baseline_runs(spark, str(tmp_path)).orderBy("run_date").collect()
    assert [r["baseline"] and r["baseline"].day for r in baselines] == [None, 5, 12, 12]
    assert [r["critical"] for r in baselines] == [None, 0, 0, 0]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lifetimes_add_up_to_the_snapshots(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    found = {r["source"]: r[1:] for r in indicators.threat_lifetimes(spark, folder).groupBy("source").agg(
        F.count("*"), F.sum("snapshots")).collect()}
    for source, diff in (("c2", addresses.c2_snapshot_diff), ("urls", urls.url_snapshot_diff)):
        assert found[source] == diff(spark, folder).agg(F.count_if("is_new"), F.count("*")).first()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_address_rows_stand_in_report_order(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    order = Window.partitionBy("period_end").orderBy(
        F.col("is_new").desc_nulls_first(), F.col("first_seen").desc_nulls_first(), "ip_address")
    expected = Tables(spark, folder).merged_ips.select("period_end", "ip_address", F.row_number().over(order).alias("rank"))
    found = addresses.c2_items(spark, folder).select("period_end", "ip_address", "rank")
    assert sorted(found.collect()) == sorted(expected.collect())


def test_revisions_are_changes_between_successive_versions(spark, small):
    versions = {}
    for r in sorted(Tables(spark, small).cve_records.collect(), key=lambda r: (r["fetched_at"], r["fetch_id"], r["pos"])):
        versions.setdefault(r["cve_id"], {}).setdefault(r["last_modified_date"], (r["cvss_v3_score"], r["cvss_v3_severity"]))
    expected = {(cve, new) for cve, of in versions.items() for old, new in zip(sorted(of), sorted(of)[1:]) if of[old] != of[new]}
    found = vulnerabilities.cve_revisions(spark, small).collect()
    assert {(r["cve_id"], r["last_modified_date"]) for r in found} == expected and len(found) == len(expected)


def test_history_stored_again_replaces_the_earlier_one(spark, small, tmp_path):
    assert report.read_latest_snapshots(spark, str(tmp_path / "none")).count() == 0
    store = str(tmp_path / "history")
    first = report.history_snapshots(spark, small, store).collect()
    assert sorted(report.history_snapshots(spark, small, store).collect()) == sorted(first)
    latest = report.read_latest_snapshots(spark, store)
    assert latest.count() == latest.distinct().count() > 0
    # A later run without any addresses leaves none of the old ones.
    nothing = report.history_tables(Tables(spark, small))["c2"].where("false")
    report.write_history(nothing, store, "c2", "99990101T000000-later")
    assert report.read_latest_snapshots(spark, store).where("source = 'c2'").count() == 0


def test_snapshots_of_files_out_of_order_equal_the_batch_form(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/c2_feed.parquet")
    days = [r[0] for r in feed.select(F.to_date("fetched_at")).distinct().orderBy(F.to_date("fetched_at")).collect()]
    late = F.to_date("fetched_at").isin(days[1], days[-1])
    for part in (feed.where(~late), feed.where(late)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/c2_feed.parquet")
        snapshots.run_snapshot_stream(spark, "c2", str(tmp_path), f"{tmp_path}/store")
    found = snapshots.stored_snapshots(spark, f"{tmp_path}/store").select("period_end", "key", "is_new").collect()
    assert sorted(found) == sorted(addresses.c2_snapshot_diff(spark, small).select("period_end", "ip_address", "is_new").collect())


def test_posts_count_however_late_they_land(spark, tmp_path):
    def post(fetch: int, landed: dt.datetime, discovered: str) -> tuple:
        return (fetch, landed, 0, "Gang", "Energy", "NL", discovered, discovered, None, None, None)

    store = str(tmp_path / "store")
    for row in (post(1, at(1, 12), "2026-01-07"), post(2, at(6, 1), "2026-05-27"), post(3, at(6, 8), "2026-01-12")):
        land(spark, tmp_path, "ransom_post_feed", [row, row])
        found = activity.stream_weekly_activity(spark, str(tmp_path), store).collect()
    assert {(r["window_end"], r["group_key"], r["posts"]) for r in found} == {
        (dt.datetime(2026, 1, 12), "gang", 2), (dt.datetime(2026, 6, 1), "gang", 1)}


def test_one_alert_per_vulnerability_also_after_a_restart(spark, small, tmp_path):
    store = str(tmp_path / "store")
    found = alerts.stream_kev_alerts(spark, small, store).collect()
    listed = {r[0] for r in Tables(spark, small).kev_records.select("cve_id").collect()}
    assert len(found) == len(listed) and {r["cve_id"] for r in found} == listed
    assert sorted(alerts.stream_kev_alerts(spark, small, store).collect(), key=repr) == sorted(found, key=repr)


def test_streams_survive_feeds_without_valid_rows(spark, tmp_path):
    """First empty feeds, then a file of rejected rows, then a good one; all made up."""
    streams = {"kev": alerts.stream_kev_alerts, "posts": activity.stream_weekly_activity, "snapshots": snapshots.stream_snapshots}
    for table in ("kev_feed", "ransom_post_feed", "c2_feed", "url_feed", "cve_feed"):
        land(spark, tmp_path, table, [])

    def found() -> dict[str, int]:
        return {name: stream(spark, str(tmp_path), str(tmp_path / "stores" / name)).count() for name, stream in streams.items()}

    assert found() == {"kev": 0, "posts": 0, "snapshots": 0}
    for fetch, day, cve, address, time in ((1, at(1, 5), "no id", "10.0.0", "never"), (2, at(1, 12), "CVE-2026-0001", "10.0.0.1", "2026-01-07")):
        land(spark, tmp_path, "kev_feed", [(fetch, day, 0, cve, "v", "p", "n", time, "d", "a", time, "Known", None)])
        land(spark, tmp_path, "ransom_post_feed", [(fetch, day, 0, "Gang", "Energy", "NL", time, time, None, None, None)])
        land(spark, tmp_path, "c2_feed", [(fetch, day, 0, address, 1, "online", None, None, None, None, time, None, "m")])
        assert found() == ({"kev": 0, "posts": 0, "snapshots": 0} if fetch == 1 else {"kev": 1, "posts": 1, "snapshots": 1})


def test_a_batch_reads_the_dates_around_it_only():
    days = [dt.date(2026, 1, d) for d in range(1, 9)]
    rebuild, needed = snapshots.dates_to_rebuild(set(days), {days[4]})
    assert (sorted(rebuild), sorted(needed)) == (days[4:6], days[3:6])
