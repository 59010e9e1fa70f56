"""Lookup-answer jobs: typed answers per service and the as-of latest answer per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.operators.dedup import last_in_feed
from threatlake.plans.tables import Tables
from threatlake.sources.landing import once

_L = ["fetch_id", "pos", "run_date"]


def geo_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Successful geolocation answers as typed location rows."""
    return once(Tables(spark, root).geo).select(*_L, "ip", "lat", "lon", "country", "country_code",
                                          "city", "isp", "asn")


def exposure_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Exposure answers: ports, known CVEs and tags per requested address."""
    return once(Tables(spark, root).exposure).select(*_L, "ip", "ports", "vulns", "tags")


def reputation_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Reputation answers with a classification, per requested address."""
    return once(Tables(spark, root).reputation).select(*_L, "ip", "classification")


def epss_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Exploit-probability answers with numeric scores per CVE id."""
    return once(Tables(spark, root).epss).select(*_L, "cve_id", "epss_score", "epss_percentile")


def breach_check_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Breach cross-check answers: found count per requested domain."""
    return once(Tables(spark, root).breach_check).select(*_L, "domain", "found")


def latest_lookups(spark: SparkSession, root: str) -> DataFrame:
    """For each run date, the latest landed answer per (service, target) as of that date.

    Answers are reduced to one per key and landing day.  Run dates get consecutive
    numbers; since every landing day is a run date, each answer covers the run numbers
    from its own day up to (not including) the key's next answered day.  Those numbers
    are listed per answer and equi-joined back to the run dates, so the work is exactly
    the output rows, with no range join.  The run-date table is one row per calendar day
    at most and is broadcast.
    """
    t = Tables(spark, root)
    daily = last_in_feed(t.rows("lookups"), ["service", "target", "run_date"])
    w = Window.partitionBy("service", "target").orderBy("run_date")
    iv = daily.withColumn("_until", F.lead("run_date").over(w))
    # Tiny: one row per run date, so an unpartitioned numbering is cheap.
    runs = t.runs("lookups").withColumn("_i", F.row_number().over(Window.orderBy("run_date")))
    start = runs.select(F.col("run_date"), F.col("_i").alias("_from"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("_last"))
    until = runs.select(F.col("run_date").alias("_until"), F.col("_i").alias("_to"))
    spans = (iv.join(F.broadcast(start), "run_date")
             .join(F.broadcast(until), "_until", "left"))
    covered = spans.select(
        "service", "target", "fetched_at", "body",
        F.explode(F.sequence(F.col("_from"),
                             F.coalesce(F.col("_to") - 1, F.col("_last")))).alias("_i"))
    out = covered.join(F.broadcast(runs), "_i")
    return out.select("run_date", "service", "target", "fetched_at", "body")
