"""Merging overlapping feeds: C2 addresses with indicators, URLs with phishing URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.urls import url_key
from threatlake.operators.dedup import first_in_feed, mark_first_in_feed

MERGED_IP_COLUMNS = ["period_end", "ip_address", "port", "status", "malware", "first_seen",
                     "last_online", "country", "as_number", "as_name", "is_new", "source"]


def merge_ip_feeds(c2: DataFrame, iocs: DataFrame) -> DataFrame:
    """Full outer join of C2 snapshot rows and latest indicators on (period_end, address).

    A C2 row keeps its columns (an offline address stays offline) and its source becomes
    ``feodo+threatfox`` when an indicator matches, else ``feodo``.  An indicator-only
    address is added as online with the indicator's name, times and port, null
    location and null ``is_new``, source ``threatfox``.
    """
    left = c2.select(*[F.col(c).alias("c_" + c) if c not in ("period_end", "ip_address") else c
                       for c in ["period_end", "ip_address", "port", "status", "malware",
                                 "first_seen", "last_online", "country", "as_number",
                                 "as_name", "is_new"]], F.lit(True).alias("_in_c2"))
    right = iocs.select("period_end", "ip_address", F.col("port").alias("i_port"),
                        F.col("malware_printable").alias("i_malware"),
                        F.col("first_seen").alias("i_first_seen"),
                        F.col("last_seen").alias("i_last_seen"), F.lit(True).alias("_in_ioc"))
    j = left.join(right, ["period_end", "ip_address"], "full_outer")
    in_c2 = F.coalesce(F.col("_in_c2"), F.lit(False))
    in_ioc = F.coalesce(F.col("_in_ioc"), F.lit(False))

    def pick(c2_col: str, ioc_value):
        return F.when(in_c2, F.col(c2_col)).otherwise(ioc_value)

    return j.select(
        "period_end", "ip_address",
        pick("c_port", F.col("i_port")).alias("port"),
        pick("c_status", F.lit("online")).alias("status"),
        pick("c_malware", F.col("i_malware")).alias("malware"),
        pick("c_first_seen", F.col("i_first_seen")).alias("first_seen"),
        pick("c_last_online", F.col("i_last_seen")).alias("last_online"),
        pick("c_country", F.lit(None).cast("string")).alias("country"),
        pick("c_as_number", F.lit(None).cast("long")).alias("as_number"),
        pick("c_as_name", F.lit(None).cast("string")).alias("as_name"),
        pick("c_is_new", F.lit(None).cast("boolean")).alias("is_new"),
        F.when(in_c2 & in_ioc, F.lit("feodo+threatfox")).when(in_c2, F.lit("feodo"))
         .otherwise(F.lit("threatfox")).alias("source"),
    )


MERGED_URL_COLUMNS = ["period_end", "url", "url_status", "date_added", "threat", "tags", "host",
                      "reporter", "is_new", "sources"]


def merge_url_feeds(base: DataFrame, phish: DataFrame) -> DataFrame:
    """Merge URL snapshot rows with phishing URLs of the same run on the normalized key.

    ``base`` rows carry ``period_end`` and feed-order columns; ``phish`` rows carry
    ``period_end``, ``url`` and ``fetched_at``.  Only the first base row per key gains
    ``openphish`` in its sources; an unmatched phishing key adds one online 'phishing'
    row dated when it landed.
    """
    b = mark_first_in_feed(base.withColumn("_key", url_key(F.col("url"))),
                           ["period_end", "_key"], "_first")
    p = first_in_feed(phish.withColumn("_key", url_key(F.col("url"))), ["period_end", "_key"])
    new = {"url": F.col("p_url"), "url_status": F.lit("online"), "date_added": F.col("p_landed"), "threat": F.lit("phishing"),
           "tags": F.array().cast("array<string>"), "host": F.lit(None).cast("string"),
           "reporter": F.lit(None).cast("string"), "is_new": F.lit(True)}
    # One join gives both: base rows with a phishing URL or without, and phishing URLs of their own.
    joined = b.withColumn("_in_base", F.lit(True)).join(
        p.select("period_end", "_key", F.col("url").alias("p_url"), F.col("fetched_at").alias("p_landed"),
                 F.lit(True).alias("_phished")), ["period_end", "_key"], "full_outer")
    base_row = F.col("_in_base").isNotNull()
    return joined.select(
        "period_end", *[F.when(base_row, F.col(name)).otherwise(value).alias(name) for name, value in new.items()],
        F.when(base_row & F.col("_first") & F.col("_phished").isNotNull(), F.array(F.lit("urlhaus"), F.lit("openphish")))
         .when(base_row, F.array(F.lit("urlhaus"))).otherwise(F.array(F.lit("openphish"))).alias("sources"))
