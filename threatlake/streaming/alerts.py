"""Stream the exploited-vulnerability catalog and alert once per newly listed vulnerability.

Each micro-batch appends its valid entries and its rejects under its batch id. The alert of a
vulnerability is its first stored entry in feed order, so neither the split into batches nor a batch
that is replayed after a failure changes the alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.times import utc_date
from threatlake.operators.dedup import first_in_feed, greatest_then_first
from threatlake.plans.stores import read_stored
from threatlake.plans.tables import Tables
from threatlake.session import default_store
from threatlake.sources import records as rec
from threatlake.sources.landing import empty_feed, stream_of, with_run_date

ENTRY_COLUMNS = [*rec.KEV_COLUMNS, "fetched_at"]


def store_entries(entries: DataFrame, batch_id: int, base: str) -> None:
    """Append the first valid entry of each vulnerability in this batch, and all rejects."""
    checked = rec.check_kev(entries.withColumn("run_date", utc_date(F.col("fetched_at"))))
    rec.rejects(checked, "kev_feed").withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy(
        "batch_id").json(f"{base}/quarantine")
    first_in_feed(rec.valid(checked, ENTRY_COLUMNS), ["cve_id"]).withColumn("batch_id", F.lit(batch_id)).write.mode(
        "append").partitionBy("batch_id").parquet(f"{base}/entries")


def alerts_of(entries: DataFrame, cves: DataFrame) -> DataFrame:
    """One alert per vulnerability in ``entries``, with its severity in ``cves`` as known on that day."""
    alerts = first_in_feed(entries, ["cve_id"]).select(
        "cve_id", F.col("run_date").alias("alerted_on"), "vendor_project", "product", "date_added", "due_date",
        F.coalesce(F.col("known_ransomware_campaign_use") == "Known", F.lit(False)).alias("ransomware"))
    known = cves.join(alerts.select("cve_id", "alerted_on"), "cve_id").where("run_date <= alerted_on")
    severity = greatest_then_first(known, ["cve_id"], "last_modified_date").select(
        "cve_id", F.col("cvss_v3_score").alias("score"), F.col("cvss_v3_severity").alias("severity"))
    return alerts.join(severity, "cve_id", "left")


def stream_kev_alerts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Read catalog files not seen yet and return all alerts so far.

    ``store`` (by default a folder under the shared checkpoint folder) holds the stream's
    checkpoint, so calling this again resumes. A catalog without valid entries gives no alerts.
    """
    base = store or default_store(spark, root, "stream_kev_alerts")
    (stream_of(spark, root, "kev_feed").writeStream
     .foreachBatch(lambda entries, batch_id: store_entries(entries, batch_id, base))
     .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    columns = rec.valid(rec.check_kev(with_run_date(empty_feed(spark, "kev_feed"))), ENTRY_COLUMNS).schema
    return alerts_of(read_stored(spark, f"{base}/entries", columns), Tables(spark, root).cve_records)
