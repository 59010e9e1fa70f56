"""The weekly run with broken sources, its log and its report documents.

Broken files and log entries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from threatlake.plans import metrics, quality, report, run_log, runs
from threatlake.plans.stores import write_counted
from threatlake.plans.tables import Tables
from threatlake.plans.weekly import weekly_report

BROKEN = ["breach_feed", "c2_feed", "kev_feed"]


@pytest.fixture(scope="module")
def weekly(spark, small, tmp_path_factory):
    """Store and steps of a run with a damaged, an empty and a missing feed."""
    landing, store = tmp_path_factory.mktemp("landing"), tmp_path_factory.mktemp("store")
    for table in os.listdir(small):
        if table[:-8] not in BROKEN:
            (landing / table).symlink_to(os.path.join(small, table))
    with open(os.path.join(small, "kev_feed.parquet"), "rb") as file:
        content = bytearray(file.read())
    content[4:len(content) // 2] = bytes(len(content) // 2 - 4)  # the schema can still be read
    (landing / "kev_feed.parquet").write_bytes(content)
    (landing / "c2_feed.parquet").mkdir()
    return str(store), weekly_report(spark, str(landing), str(store)).collect()


def test_a_broken_source_costs_only_itself(spark, weekly):
    store, steps = weekly
    assert sorted(s["step"] for s in steps if s["status"] != "ok") == [f"source:{feed}" for feed in BROKEN]
    last = run_log.read_run_log(spark, f"{store}/run_log").orderBy("period_end").collect()[-1]
    assert last["failed_sources"] == BROKEN
    assert last["status"] in ("partial", "failed")
    assert last["step_seconds"]["report:json"] > 0
    documents = spark.read.json(f"{store}/reports")
    assert documents.selectExpr("max(size(malicious_urls))").first()[0] > 10


def test_rows_counted_while_writing_equal_the_stored_ones(spark, small, weekly):
    store, _ = weekly
    logged = {(r["period_end"].date(), source): n for r in run_log.read_run_log(spark, f"{store}/run_log").collect()
              for source, n in (r["source_counts"] or {}).items()}
    whole = ("cves", "urls", "phish", "iocs", "ransom_posts", "ransom_groups")
    counted = {(r["run_date"], r["source"]): r["rows"] for r in quality.source_counts(spark, small).collect()}
    assert {k: n for k, n in logged.items() if k[1] in whole} == {k: n for k, n in counted.items() if k[1] in whole}
    assert all(n == 0 for (_, source), n in logged.items() if source in ("kev", "c2", "breaches"))


def test_days_without_rows_are_not_counted(spark, tmp_path):
    rows = spark.createDataFrame([(dt.date(2026, 1, 5),)] * 3 + [(None,)], "day date")
    days = [dt.date(2026, 1, 12), dt.date(2026, 1, 5)]
    assert write_counted(rows, str(tmp_path / "out"), F.col("day"), days) == {days[1]: 3}


def test_two_writers_and_a_patch_give_one_row_per_run(spark, tmp_path):
    log = str(tmp_path / "log")
    entries = [spark.createDataFrame([(run, "success", 10.0)], "run_id string, status string, seconds double") for run in "ab"]
    for entry in entries:
        run_log.append_entries(entry, log)
    run_log.append_entries(entries[0].drop("seconds"), log)
    run_log.patch_entry(spark, log, "a", status="partial", failed_sources=["kev_feed"])
    found = {r["run_id"]: (r["status"], r["seconds"], r["failed_sources"]) for r in run_log.read_run_log(spark, log).collect()}
    assert found == {"a": ("partial", 10.0, ["kev_feed"]), "b": ("success", 10.0, None)}


def test_states_follow_the_logged_steps(spark, small):
    t = Tables(spark, small)
    health = {r["run_date"]: (r["health"], r["failed_sources"]) for r in runs.run_health(spark, small).collect()}
    states = {r["run_date"]: r for r in runs.run_states(t).collect()}
    assert {day: (r["status"], r["failed_sources"]) for day, r in states.items() if day in health} == health
    day = max(health)
    seconds = t.land.raw("run_steps").dropDuplicates(["fetch_id", "pos"]).where(F.to_date("fetched_at") == F.lit(day)).agg(F.sum("seconds"))
    assert states[day]["seconds"] == pytest.approx(seconds.first()[0])


def test_report_documents_are_written_and_enriched(spark, small, tmp_path):
    found = report.report_document(spark, small, str(tmp_path)).orderBy("period_end").collect()
    last = json.loads(found[-1]["json"])
    assert last["run_id"] == f"run-{found[-1]['period_end']:%Y%m%d}" and last["duration_seconds"] > 0 and last["generated_at"]
    assert {"is_kev", "epss_score", "cwe"} <= last["cves"][0].keys()
    assert {"reputation", "blocklisted", "ports", "techniques"} <= last["malicious_ips"][0].keys()
    assert spark.read.json(f"{tmp_path}/reports").count() == len(found)


def test_damaged_history_is_a_cold_start(spark, small, tmp_path):
    store = str(tmp_path)
    report.write_history(report.history_tables(Tables(spark, small))["kev"], store, "kev", "20260101T000000-a")
    assert report.read_latest_snapshots(spark, store).count() > 0
    for folder, _, files in os.walk(f"{store}/source=kev"):
        for name in files:
            if name.endswith(".parquet"):
                with open(os.path.join(folder, name), "wb") as file:
                    file.write(b"not a table")
            elif name.endswith(".crc"):
                os.remove(os.path.join(folder, name))
    assert report.read_latest_snapshots(spark, store).count() == 0


def test_new_weeks_alone_give_the_kpis_of_a_full_run(spark, small, tmp_path):
    """All but the last three runs land first; then those, and only their days are read."""
    landing, store = tmp_path / "landing", str(tmp_path / "store")
    for part in (F.col("fetched_at") < "2026-06-20", F.col("fetched_at") >= "2026-06-20"):
        for feed in metrics.METRIC_FEEDS:
            spark.read.parquet(f"{small}/{feed}.parquet").where(part).coalesce(1).write.mode("append").parquet(f"{landing}/{feed}.parquet")
        if not (landing / "label_dims.parquet").exists():
            (landing / "label_dims.parquet").symlink_to(os.path.join(small, "label_dims.parquet"))
        found = metrics.updated_kpis(spark, str(landing), store)
    assert sorted(found.collect(), key=repr) == sorted(metrics.report_kpis(spark, small).collect(), key=repr)
    assert spark.read.parquet(f"{store}/facts").count() == found.count()


def test_run_log_stores_what_it_counts(spark, small, tmp_path):
    found = run_log.run_log(spark, small, str(tmp_path / "log"))
    [cves] = (tmp_path / "log" / "tables").glob("*/cve_rows")
    assert "cve_id" in spark.read.parquet(str(cves)).columns and "description" not in spark.read.parquet(str(cves)).columns
    columns = ["period_end", "status", "sources_status", "source_counts", "counters"]
    # Tables that aren't stored have all columns.
    whole = run_log.run_entries(Tables(spark, small)).select(columns).orderBy("period_end").collect()
    assert found.select(columns).orderBy("period_end").collect() == whole != []
