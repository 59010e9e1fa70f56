"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.llm.storage import stored


def running_totals(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """Add the totals of all earlier rows in a global order: ``amount_before``, ``rows_before``.

    Rows are dealt into ranges of the order. The total of each range, one small row per
    partition, gives every range its starting point, so no task sees more than its own range.
    Column names ``part``, ``amount_before`` and ``rows_before`` must be free.
    """
    ranges = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("part").agg(F.sum(amount).alias("amount"), F.count("*").alias("n"))
              .select("part", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("amount_start"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_start")))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges
            .withColumn("amount_before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .withColumn("rows_before", F.count(F.lit(1)).over(within))
            .join(F.broadcast(starts), "part")  # one row per partition
            .withColumn("amount_before", F.col("amount_before") + F.col("amount_start"))
            .withColumn("rows_before", F.col("rows_before") + F.col("rows_start"))
            .drop("part", "amount_start", "rows_start"))


def stored_bytes(text: str) -> Column:
    """UTF-8 bytes of a text (null: none) and 8 for its row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) to every row.

    Shards are contiguous in ``order`` and cut where the running total of ``size`` comes nearest
    to equal parts, so a shard is off by one row at most. ``order`` should name enough columns to
    tell rows apart; rows equal in all of them can change places. Nulls come first. An empty
    table gives none; a table with fewer rows than shards leaves some shards empty. To write
    documents by shard, pass them with all their columns and partition the output by ``shard``.
    """
    placed = stored(running_totals(rows, order, size), "placed")
    total = placed.agg(F.sum(size)).first()[0] or 1
    middle = 2 * F.col("amount_before") + F.col(size)
    sharded = placed.withColumn(
        "shard", F.least(F.floor(middle / F.lit(2 * total / shards)), F.lit(shards - 1)).cast("int"))
    first = sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return (sharded.join(F.broadcast(first), "shard")  # one row per shard
            .withColumn("slot", F.col("rows_before") - F.col("first_row"))
            .drop("amount_before", "rows_before", "first_row"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every row of ``documents`` into one of 24 shards of nearly equal bytes."""
    docs = stored(spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", stored_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")), "document-sizes")
    return balanced_shards(docs, ["doc_id", "text_crc32", "size"], "size", 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
