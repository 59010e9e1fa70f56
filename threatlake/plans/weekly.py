"""The whole weekly run: every source in a guarded step of its own, then shared tables, history, report and log."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from threatlake.plans.quality import CHECKED_TABLES, rejects_of, write_quarantine
from threatlake.plans.report import (history_tables, report_document_table, write_history, write_report_documents)
from threatlake.plans.run_log import append_entries, patch_entry, run_entries
from threatlake.plans.stores import new_run_token
from threatlake.plans.tables import FEED_TABLES, SHARED_TABLES, Tables
from threatlake.session import default_store

#: Sources as the log names their row counts, and the stored table that holds the rows.
COUNTED_TABLES = {
    "cves": "period_cves", "kev": "period_kev", "c2": "c2_snapshot_diff", "urls": "url_snapshot_diff", "phish": "phish_records",
    "iocs": "ioc_records", "breaches": "period_breaches", "ransom_posts": "period_posts", "blocklist": "blocklisted_ips",
}
FEEDS = [*FEED_TABLES, "lookups", "label_dims", "run_steps"]


class Step(NamedTuple):
    """Outcome of one step: ``ok`` or ``failed:<error>``, the rows it stored if they were counted, and where."""
    step: str
    status: str
    seconds: float
    rows: int | None
    path: str


class Steps(list[Step]):
    """Runs steps so that one that fails doesn't stop the others, and notes how each one went."""

    def run(self, name: str, path: str, action: Callable[[], int | None]) -> bool:
        start, rows = time.time(), None
        try:
            rows, status = action(), "ok"
        except Exception as error:  # whatever is wrong with one source or output must not end the run
            status = f"failed:{type(error).__name__}"
        self.append(Step(name, status, round(time.time() - start, 3), rows, path))
        return status == "ok"

    def failed(self, kind: str) -> list[str]:
        """Names of the failed steps of one kind, as in ``kind:name``."""
        return sorted(s.step.removeprefix(f"{kind}:") for s in self if s.step.startswith(f"{kind}:") and s.status != "ok")


def counted_rows(t: Tables) -> DataFrame:
    """Rows kept per source and run date (run_date, source, rows), as counted while the tables were stored."""
    groups = sum(t.stored_counts.get("group_records", {}).values())
    rows = [(day, source, t.stored_counts.get(table, {}).get(day, 0)) for day, _ in t.noted_arrivals["cve_feed"]
            for source, table in COUNTED_TABLES.items()]
    rows += [(day, "ransom_groups", groups) for day, _ in t.noted_arrivals["cve_feed"]]
    return t.spark.createDataFrame(rows, "run_date date, source string, rows bigint")


def weekly_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The whole weekly run over every landed period. Returns one row per step.

    Each source is read, checked and stored in a step of its own. One that is missing, empty or damaged
    counts as a source without rows from then on. Then follow the shared tables, the history, one report
    document per period and the run log, where the latest run names the failed sources.
    """
    base = store or default_store(spark, root, "weekly")
    t, token, steps = Tables(spark, root), new_run_token(), Steps()
    folder, started = f"{base}/tables/{token}", time.time()

    def take_in(feed: str) -> int | None:
        t.take_in(feed, folder)
        if feed in CHECKED_TABLES:
            write_quarantine(rejects_of(t, feed), f"{base}/quarantine", token)
        return sum(t.stored_counts[FEED_TABLES[feed]].values()) if feed in FEED_TABLES else None

    def store_table(name: str) -> int:
        t.store([name], folder)
        return sum(t.stored_counts[name].values())

    for feed in FEEDS:
        if not steps.run(f"source:{feed}", folder, lambda: take_in(feed)):
            t.leave_out(feed)
    for name in SHARED_TABLES:
        steps.run(f"table:{name}", folder, lambda: store_table(name))
    for source, rows in history_tables(t).items():
        steps.run(f"history:{source}", f"{base}/history", lambda: write_history(rows, f"{base}/history", source, token))
    steps.run("report:json", f"{base}/reports",
              lambda: write_report_documents(report_document_table(t), f"{base}/reports", token))

    def log() -> None:
        append_entries(run_entries(t, counted_rows(t)), f"{base}/run_log")
        if t.known_days():  # earlier runs keep what was logged of them; the latest is this one
            bad = [s for s in steps if s.status != "ok"]
            patch_entry(spark, f"{base}/run_log", f"run-{max(t.known_days()):%Y%m%d}", seconds=time.time() - started,
                        status="failed" if steps.failed("report") else "partial" if bad else None,
                        failed_sources=steps.failed("source") or None,
                        step_seconds={s.step: s.seconds for s in steps})

    steps.run("run_log", f"{base}/run_log", log)
    return spark.createDataFrame(steps, "step string, status string, seconds double, rows bigint, path string")
