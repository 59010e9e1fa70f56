"""The run log: what each weekly run did, as an append-only table of revisions.

Every entry and every later patch is appended with a revision. Readers merge them by run id and take the
latest value of each field, so runs may log at the same time and a patch names only what it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlake.operators.periods import period_end_of
from threatlake.plans.metrics import headline_values
from threatlake.plans.quality import source_counts_table
from threatlake.plans.report import run_id_of
from threatlake.plans.runs import run_states
from threatlake.plans.stores import new_run_token
from threatlake.plans.tables import FEED_TABLES, Tables, prepared_tables
from threatlake.session import default_store

ENTRY_COLUMNS = (
    "run_id string, period_start timestamp, period_end timestamp, status string, sources_status map<string, string>, "
    "failed_sources array<string>, source_counts map<string, bigint>, counters map<string, bigint>, "
    "step_seconds map<string, double>, seconds double, baseline_period_end timestamp")

#: What the states and counts of an entry need of the stored tables.
COUNTED_COLUMNS = {
    "fetch_id", "pos", "fetched_at", "run_date", "period_end", "cve_id", "published_date", "last_modified_date", "cvss_v3_severity",
    "date_added", "due_date", "known_ransomware_campaign_use", "ip_address", "status", "url", "url_status", "ioc_type", "ioc_value",
    "malware_printable", "first_seen", "name", "added_date", "group_name", "group_key", "discovered", "in_period",
    "family", "prefix_len", "hi", "lo"}


def entry_schema() -> T.StructType:
    return T.StructType.fromDDL(ENTRY_COLUMNS)


def run_entries(t: Tables, source_counts: DataFrame | None = None) -> DataFrame:
    """One log entry per run date: state and durations, rows kept per source, headline counts, and the
    baseline, which is the latest earlier run that did not fail.

    ``source_counts`` (run_date, source, rows) are counted from the tables unless they are given.
    """
    counts = (source_counts_table(t) if source_counts is None else source_counts).groupBy("run_date").agg(
        F.map_from_entries(F.collect_list(F.struct("source", F.col("rows").cast("long")))).alias("source_counts"))
    counters = headline_values(t).groupBy("period_end").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("counters"))
    entries = (run_states(t).join(counts, "run_date", "left").withColumn("period_end", period_end_of(F.col("run_date")))
               .join(counters, "period_end", "left"))
    # One row per run date, so an unpartitioned window is small.
    earlier = Window.orderBy("period_end").rowsBetween(Window.unboundedPreceding, -1)
    return entries.select(
        run_id_of(F.col("period_end")).alias("run_id"),
        F.timestamp_micros(F.unix_micros("period_end") - F.lit(7 * 86_400_000_000)).alias("period_start"), "period_end",
        "status", "sources_status", "failed_sources", "source_counts", "counters", "step_seconds", "seconds",
        F.last(F.when(F.col("status") != "failed", F.col("period_end")), ignorenulls=True).over(earlier)
        .alias("baseline_period_end"))


def append_entries(entries: DataFrame, path: str) -> None:
    """Add a revision of each entry; fields that are missing or null keep their earlier value."""
    fields = [F.col(f.name) if f.name in entries.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in entry_schema()]
    entries.select(*fields).withColumn("revision", F.lit(new_run_token())).write.mode("append").parquet(path)


def patch_entry(spark: SparkSession, path: str, run_id: str, **fields: object) -> None:
    """Change some fields of a logged run, for instance when a step is repeated later."""
    known = T.StructType([f for f in entry_schema() if f.name in ("run_id", *fields)])
    append_entries(spark.createDataFrame([{"run_id": run_id, **fields}], known), path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per run with the latest value of every field."""
    log = spark.read.schema(f"{ENTRY_COLUMNS}, revision string").parquet(path)
    return log.groupBy("run_id").agg(*[F.max_by(name, F.when(F.col(name).isNotNull(), F.col("revision"))).alias(name)
                                       for name in log.columns if name not in ("run_id", "revision")])


def run_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Log every run with its state, durations, counts and baseline, and return the log."""
    base = store or default_store(spark, root, "run_log")
    # Of the lookup answers only the run dates count.
    t = prepared_tables(spark, root, f"{base}/tables/{new_run_token()}", feeds=FEED_TABLES, columns=COUNTED_COLUMNS)
    append_entries(run_entries(t), f"{base}/log")
    return read_run_log(spark, f"{base}/log")
