"""Malicious addresses, URLs, domains and hashes over all landed weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.functions.text import trim_ws
from threatlake.functions.times import utc_date
from threatlake.functions.urls import url_key
from threatlake.plans.tables import Tables, indicator_addresses, with_valid_address
from threatlake.sources import records as rec


def indicator_registry(spark: SparkSession, root: str) -> DataFrame:
    """One row per indicator: first and last sighting, number of runs, and the feeds that report it.

    Copies of landed files change nothing here, so they are not collapsed first, and each task
    reduces its sightings before the shuffle. Domains and hashes are trimmed and lower-cased, URLs
    compare by their matching key.
    """
    t = Tables(spark, root)

    def landed(name: str) -> DataFrame:
        return t.land.raw(name).withColumn("run_date", utc_date(F.col("fetched_at")))

    def sightings(rows: DataFrame, feed: str, kind, indicator) -> DataFrame:
        return rows.select(kind.alias("kind"), indicator.alias("indicator"), "run_date", F.lit(feed).alias("feed"))

    iocs = rec.valid(rec.check_iocs(landed("ioc_feed")), rec.IOC_COLUMNS)
    value, kind = F.col("ioc_value"), F.col("ioc_type")
    seen = [
        sightings(rec.valid(rec.check_c2(landed("c2_feed")), ["run_date", "ip_address"]), "c2_feed",
                  F.lit("ip"), F.col("ip_address")),
        sightings(with_valid_address(indicator_addresses(iocs).select("ip_address", "run_date").distinct()), "ioc_feed",
                  F.lit("ip"), F.col("ip_address")),
        sightings(rec.valid(rec.check_urls(landed("url_feed")), ["run_date", "url"]), "url_feed",
                  F.lit("url"), url_key(F.col("url"))),
        sightings(rec.phish_urls(landed("phish_feed")), "phish_feed", F.lit("url"), url_key(F.col("url"))),
        sightings(iocs.where(kind.isin("url", "domain", "md5_hash", "sha256_hash")), "ioc_feed",
                  F.when(kind.isin("url", "domain"), kind).otherwise("hash"),
                  F.when(kind == "url", url_key(value)).otherwise(F.lower(trim_ws(value)))),
    ]
    every = seen[0]
    for part in seen[1:]:
        every = every.union(part)
    return (every.where(trim_ws(F.col("indicator")) != "").groupBy("kind", "indicator")
            .agg(F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
                 F.size(F.collect_set("run_date")).cast("long").alias("runs"),
                 F.sort_array(F.collect_set("feed")).alias("feeds")))


def threat_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken stretch of weekly snapshots in which an address or URL was listed."""
    t = Tables(spark, root)
    rows = (t.c2_snapshot_diff.select(F.lit("c2").alias("source"), F.col("ip_address").alias("key"), "period_end", "is_new")
            .union(t.url_snapshot_diff.select(F.lit("urls"), "url", "period_end", "is_new")))
    # A key is new exactly where a stretch begins.
    so_far = Window.partitionBy("source", "key").orderBy("period_end")
    stretches = (rows.withColumn("stretch", F.sum(F.col("is_new").cast("int")).over(so_far).cast("int"))
                 .groupBy("source", "key", "stretch")
                 .agg(F.min("period_end").alias("first_end"), F.max("period_end").alias("last_end"),
                      F.count("*").alias("snapshots")))
    last = (t.c2_rows.select(F.lit("c2").alias("source"), "run_date")
            .union(t.url_rows.select(F.lit("urls"), "run_date"))
            .groupBy("source").agg(F.max("run_date").alias("last_run")))
    return stretches.join(F.broadcast(last), "source").select(
        "source", "key", "stretch", "first_end", "last_end", "snapshots",
        (utc_date(F.col("last_end")) == F.col("last_run")).alias("still_listed"))
