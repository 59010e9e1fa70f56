"""Malicious and phishing URL jobs: records, snapshots, merge, rankings, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.text import shorten
from threatlake.operators.breakdowns import share_breakdown
from threatlake.operators.merge import MERGED_URL_COLUMNS
from threatlake.operators.ranking import top_n
from threatlake.plans.stores import day_key, published
from threatlake.plans.tables import Tables
from threatlake.sources import records as rec

URL_DIFF_COLUMNS = ["period_end", "url", "url_status", "date_added", "threat", "tags", "host",
                    "reporter", "is_new"]


def url_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid URL snapshot rows with default tags and hosts."""
    return rec.valid(Tables(spark, root).url_checked, rec.URL_COLUMNS)


def phish_records(spark: SparkSession, root: str) -> DataFrame:
    """One trimmed phishing URL per non-blank landed line."""
    return Tables(spark, root).phish_records.select(*rec.PHISH_COLUMNS)


def url_snapshot_diff(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per snapshot: first row per exact URL, flagged new against the previous snapshot; written by period."""
    return published(Tables(spark, root).url_snapshot_diff.select(*URL_DIFF_COLUMNS), root, "url_snapshot_diff",
                     store, period=day_key("period_end"))


def merged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per run: malicious URLs merged with phishing URLs on the normalized key."""
    return Tables(spark, root).merged_urls.select(*MERGED_URL_COLUMNS)


def top_urls_table(t: Tables, n: int = 50) -> DataFrame:
    order = [F.size("sources").desc_nulls_first(), F.col("is_new").desc_nulls_first(),
             F.col("date_added").desc_nulls_first(), F.col("url").asc_nulls_first()]
    return top_n(t.merged_urls, ["period_end"], order, n).select(
        "period_end", "rank", "url", "sources", "is_new", "date_added", "url_status", "threat")


def top_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the fifty top-ranked merged URLs, corroborated ones first."""
    return top_urls_table(Tables(spark, root))


def url_items_table(t: Tables) -> DataFrame:
    top = top_urls_table(t)
    return top.select("period_end", "rank", F.col("url").alias("url_full"),
                      shorten(F.col("url"), 80).alias("url_short"),
                      F.col("threat").alias("threat_type"), "sources")


def url_items(spark: SparkSession, root: str) -> DataFrame:
    """Per run: display rows for the top URLs, long URLs shortened to 80 characters."""
    return url_items_table(Tables(spark, root))


def threat_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Per run: share of merged URLs per threat type, top ten."""
    return share_breakdown(Tables(spark, root).merged_urls, "period_end", "threat")


def active_threat_counts_table(t: Tables) -> DataFrame:
    zero = F.lit(0).cast("long")
    c2 = t.merged_ips.groupBy("period_end").agg(
        F.count_if(F.col("status") == "online").alias("active_c2")).select(
        "period_end", "active_c2", zero.alias("online_urls"), zero.alias("url_pool"))
    online = t.url_snapshot_diff.groupBy("period_end").agg(
        F.count_if(F.col("url_status") == "online").alias("online_urls")).select(
        "period_end", zero.alias("active_c2"), "online_urls", zero.alias("url_pool"))
    pool = t.merged_urls.groupBy("period_end").agg(F.count(F.lit(1)).alias("url_pool")).select(
        "period_end", zero.alias("active_c2"), zero.alias("online_urls"), "url_pool")
    return c2.unionByName(online).unionByName(pool).groupBy("period_end").agg(
        F.sum("active_c2").alias("active_c2"), F.sum("online_urls").alias("online_urls"),
        F.sum("url_pool").alias("url_pool"))


def active_threat_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run: online C2 addresses after the merge, online URLs before the URL merge,
    and the merged URL pool size."""
    return active_threat_counts_table(Tables(spark, root))
