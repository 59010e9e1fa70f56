"""Remove lines that many documents share, deciding on line hashes instead of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.llm.storage import stored
from threatlake.llm.texts import SPACES, lower_ascii, whole

#: Bits that one word of a bitmap holds.
WORD_BITS = 32


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A to Z lower-cased."""
    return lower_ascii(F.regexp_replace(line, rf"\A{SPACES}|{SPACES}\z", ""))


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines each document loses: doc_id, text_hash and ``dropped``.

    A line whose key has at least ``min_chars`` code points and stands in at least ``min_docs``
    documents stays only in the largest doc_id that holds it, at all its places there. ``dropped``
    is a bitmap cut into words of 32 lines, of which only those with a dropped line are kept;
    documents that keep every line have no row. Rows with one doc_id count as one document; those
    without one count as none and keep their lines.

    Line hashes are dealt into ranges and ordered within them by document, largest first. A range
    ends between two documents even within one hash, so a line that very many documents share
    spreads over many tasks. One walk through each range finds the first document of a line and
    counts the others. Only the first and last line of a range can go on in another; their
    counts are added up apart, which takes two rows per range.
    """
    lines = docs.select("doc_id", F.xxhash64(whole("text")).alias("text_hash"),
                        F.posexplode(F.split(whole("text"), "\n")).alias("place", "line"))
    # The key is never longer than the line, so most short lines need no key.
    keys = (lines.where(F.char_length("line") >= min_chars).withColumn("key", line_key(F.col("line")))
            .where(F.char_length("key") >= min_chars))
    # Written first: ranges are drawn in a pass of their own, which should not split texts again.
    hashes = stored(keys.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"),
                                "doc_id", "text_hash", "place"), "line-hashes")
    line = ["hash", "hash2"]
    places = stored(hashes.repartitionByRange(*line, F.desc("doc_id")).withColumn("part", F.spark_partition_id()), "line-ranges")
    ends = places.groupBy("part").agg(F.min(F.struct(*line)).alias("from"), F.max(F.struct(*line)).alias("to")).select(
        F.explode(F.array("from", "to")).alias("end")).select("end.*").distinct()
    going_on = places.join(F.broadcast(ends), line).groupBy(*line).agg(
        F.count_distinct("doc_id").alias("all_docs"), F.max("doc_id").alias("first_of_all"))

    here = Window.partitionBy("part", *line)
    walk = here.orderBy(F.desc("doc_id"))
    walked = (places.withColumn("first_doc", F.first("doc_id").over(walk))
              .withColumn("nth", F.when(F.col("doc_id").isNotNull(), F.dense_rank().over(walk)))
              .withColumn("n_docs", F.max("nth").over(here)))
    lost = walked.join(F.broadcast(going_on), line, "left").where(
        (F.coalesce("all_docs", "n_docs") >= min_docs) & (F.col("doc_id") < F.coalesce("first_of_all", "first_doc")))
    bit = F.expr(f"shiftleft(1L, place % {WORD_BITS})")
    return (lost.groupBy("doc_id", "text_hash", F.floor(F.col("place") / WORD_BITS).cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def without_shared_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply bitmaps to their documents: doc_id, n_lines, n_dropped and the text that stays.

    ``n_lines`` counts the lines before, one for a null or empty text. A document that loses all
    its lines has an empty text.
    """
    lost = bitmaps.select(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash"), "dropped")
    lines = F.split(F.col("text"), "\n")
    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0), lambda total, word: total + F.bit_count(word))
    joined = (docs.select("doc_id", whole("text").alias("text"), F.xxhash64(whole("text")).alias("text_hash"))
              .join(lost, (F.col("doc_id") == F.col("lost_id")) & (F.col("text_hash") == F.col("lost_hash")), "left"))
    kept = F.expr(f"""filter(split(text, '\\n'), (line, place) ->
        getbit(coalesce(try_element_at(dropped, cast(place div {WORD_BITS} as int)), 0L), place % {WORD_BITS}) = 0)""")
    return joined.select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what stays of every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_shared_lines(docs, shared_line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
