"""Stream landed C2 and URL snapshot files: validate, deduplicate, diff, store.

Each micro-batch (in ``foreachBatch``) appends its validated records by run date and batch. It then
rebuilds the snapshots of the run dates it touched, and of the next stored date, whose diff depends on
them. For that it reads the records of those dates and of the ones before them, and no other history.
Nothing stored is rewritten: readers keep the latest batch per run date and collapse copies, so a batch
replayed after a failure adds identical rows that count once. After a stop, the checkpoint resumes at
the first unfinished batch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.operators.dedup import first_in_feed
from threatlake.operators.periods import period_end_of
from threatlake.operators.snapshots import diff_snapshots
from threatlake.plans.stores import read_stored
from threatlake.session import default_store
from threatlake.sources import records as rec
from threatlake.sources.landing import landed, stream_of

SOURCES = {
    "c2": ("c2_feed", "ip_address", rec.check_c2, rec.C2_COLUMNS),
    "urls": ("url_feed", "url", rec.check_urls, rec.URL_COLUMNS),
}


SNAPSHOTS = "run_date date, batch_id bigint, period_end timestamp, key string, is_new boolean"


def dates_to_rebuild(dates: set[dt.date], touched: set[dt.date]) -> tuple[set[dt.date], set[dt.date]]:
    """Of all stored ``dates``: those whose snapshot changes, and those that must be read for it."""
    ordered = sorted(dates)
    before = dict(zip(ordered[1:], ordered))
    rebuild = {day for day in ordered if day in touched or before.get(day) in touched}
    return rebuild, rebuild | {before[day] for day in rebuild if day in before}


def _process_batch(spark: SparkSession, source: str, base: str):
    table, key, check, columns = SOURCES[source]
    folder = f"{base}/{source}"

    def run(batch: DataFrame, batch_id: int) -> None:
        checked = check(landed(batch)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rec.rejects(checked, table).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "append").partitionBy("batch_id", "source", "run_date").json(f"{folder}/quarantine")
        valid = rec.valid(checked, columns + ["fetched_at", "batch_id"])
        valid.write.mode("append").partitionBy("run_date", "batch_id").parquet(f"{folder}/records")
        valid.select("run_date", "batch_id").distinct().write.mode("append").parquet(f"{folder}/dates")
        # One row per batch and run date, so the dates are few however long the history.
        dates = [tuple(r) for r in spark.read.schema("run_date date, batch_id bigint").parquet(f"{folder}/dates").collect()]
        rebuild, needed = dates_to_rebuild({day for day, _ in dates}, {day for day, of in dates if of == batch_id})
        if not rebuild:
            return
        records = spark.read.schema(valid.schema).parquet(f"{folder}/records").where(
            F.col("run_date").isin(*needed)).dropDuplicates(["fetch_id", "pos"])
        (diff_snapshots(first_in_feed(records, ["run_date", key]), key).where(F.col("run_date").isin(*rebuild))
         .select("run_date", F.lit(batch_id).cast("long").alias("batch_id"),
                 period_end_of(F.col("run_date")).alias("period_end"), F.col(key).alias("key"), "is_new")
         .write.mode("append").partitionBy("run_date", "batch_id").parquet(f"{folder}/snapshots"))

    return run


def run_snapshot_stream(spark: SparkSession, source: str, root: str, base: str) -> None:
    """Process every landed file of one source that the checkpoint has not seen yet."""
    (stream_of(spark, root, SOURCES[source][0]).writeStream.foreachBatch(_process_batch(spark, source, base))
     .option("checkpointLocation", f"{base}/{source}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def stored_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Final stored snapshots as (source, period_end, key, is_new)."""
    def of(source: str) -> DataFrame:
        snapshots = read_stored(spark, f"{base}/{source}/snapshots", SNAPSHOTS)
        newest = snapshots.groupBy("run_date").agg(F.max("batch_id").alias("batch_id"))
        return (snapshots.join(newest, ["run_date", "batch_id"], "left_semi").dropDuplicates(["run_date", "key"])
                .select(F.lit(source).alias("source"), "period_end", "key", "is_new"))

    return reduce(DataFrame.union, map(of, SOURCES))


def stream_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stream the landed C2 and URL files under ``root`` and return the stored snapshots.

    The store (default: under the shared checkpoint folder, one per landing root) keeps
    the checkpoint, so calling this again resumes instead of reprocessing.
    """
    base = store or default_store(spark, root, "stream_snapshots")
    for source in SOURCES:
        run_snapshot_stream(spark, source, root, base)
    return stored_snapshots(spark, base)


def stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected items stored by the stream (source, fetch_id, pos, reasons, item)."""
    return spark.read.json(f"{base}/*/quarantine").dropDuplicates(["source", "fetch_id", "pos"])
