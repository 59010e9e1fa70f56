"""Read whole landed JSON responses and cut them into items.

A response is one JSON document in ``body`` with the ``fetch_id`` and ``fetched_at`` of its file. Its
envelope decides whether it was read, is empty or failed; a failed one costs only itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.sources import records as rec
from threatlake.sources.landing import FEED_SCHEMAS, once, with_run_date

#: Each feed's check of its items, and the names of value and time in its records.
ITEM_CHECKS = {"ioc_feed": (rec.check_iocs, "ioc_value", "first_seen"), "url_feed": (rec.check_urls, "url", "date_added")}


def opened_indicators(body: Column) -> tuple[Column, Column]:
    """State and raw items of ``{"query_status": ..., "data": [...]}``; only the status ``ok`` has items."""
    document = F.from_json(body, "query_status string, data array<string>, broken string", {"columnNameOfCorruptRecord": "broken"})
    status = F.when(document["broken"].isNotNull(), "failed").when(document["query_status"] == "no_result", "empty").when(
        document["query_status"] == "ok", F.when(F.size(document["data"]) > 0, "read").otherwise("empty")).otherwise("failed")
    return F.coalesce(status, F.lit("failed")), document["data"]


def opened_urls(body: Column) -> tuple[Column, Column]:
    """State and raw items of ``{"<id>": [...], ...}``, in the order of the document."""
    items = F.flatten(F.map_values(F.from_json(body, "map<string, array<string>>")))
    return F.when(items.isNull(), "failed").when(F.size(items) == 0, "empty").otherwise("read"), items


ENVELOPES = {"ioc_feed": opened_indicators, "url_feed": opened_urls}


def opened_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Responses with their ``status`` (read, empty or failed) and raw ``items``; null bodies failed."""
    status, items = ENVELOPES[feed](F.col("body"))
    return responses.select("fetch_id", "fetched_at", status.alias("status"), items.alias("items"))


def response_items(opened: DataFrame, feed: str) -> DataFrame:
    """Landed rows of all items of the responses that could be read, each with its raw text ``raw``.

    An item's place is its own ``pos``, or else its ``place`` in the document. The other columns are those of
    the landed table, so the feed's usual checks apply. A response that is empty or failed has one row without
    a place, so that the state of every response is known from the same rows.
    """
    item = F.from_json("raw", f"pos bigint, {FEED_SCHEMAS[feed]}")
    rows = opened.select("fetch_id", "fetched_at", "status", F.posexplode_outer(
        F.when(F.col("status") == "read", F.col("items"))).alias("place", "raw"))
    return with_run_date(rows.withColumn("item", item).select(
        "fetch_id", "fetched_at", "status", "place", F.coalesce("item.pos", F.col("place").cast("long")).alias("pos"), "raw",
        *[F.col("item")[f.name].alias(f.name) for f in rows.select(item.alias("i")).schema["i"].dataType if f.name != "pos"]))


def checked_items(items: DataFrame, feed: str) -> DataFrame:
    """Every item once: source, fetch_id, pos, run_date, valid, value, seen_at, tags, reasons and its raw text."""
    check, value, time = ITEM_CHECKS[feed]
    valid = F.size("reasons") == 0
    typed = lambda name: F.when(valid, F.col(name))
    return once(check(items, "raw").select(
        F.lit(feed).alias("source"), "fetch_id", "pos", "run_date", valid.alias("valid"), typed(value).alias("value"),
        typed(time).alias("seen_at"), typed("tags").alias("tags"), "reasons", F.col("raw").alias("item")))


def take_in_responses(responses: DataFrame, feed: str, folder: str) -> DataFrame:
    """Read responses of one feed and return all their items, as :func:`checked_items` describes them.

    Written under ``folder``, which must be new: ``landed`` (all items as the feed's table has them, see
    :func:`response_items`), ``responses`` (fetch_id and status of each), ``items``, and ``quarantine`` with the raw
    text and the reasons of invalid ones. The responses are large, so they are opened only once.
    """
    spark = responses.sparkSession
    response_items(opened_responses(responses, feed), feed).write.parquet(f"{folder}/landed", compression="zstd")
    landed = spark.read.parquet(f"{folder}/landed")
    landed.where("place is null or place = 0").select("fetch_id", "status").write.parquet(f"{folder}/responses")
    checked_items(landed.where("status = 'read'"), feed).write.parquet(f"{folder}/items", compression="zstd")
    items = spark.read.parquet(f"{folder}/items")
    items.where("not valid").select("source", "fetch_id", "pos", "reasons", "item").write.json(f"{folder}/quarantine")
    return items
