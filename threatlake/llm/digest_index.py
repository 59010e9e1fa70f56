"""Exact duplicates, found through an index of text digests that lasts between runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm.storage import new_folder, stored
from threatlake.llm.texts import lower_ascii, whole


def text_digest(text: str):
    """SHA-256 of a text with A to Z lower-cased, as lowercase hex."""
    return F.sha2(lower_ascii(whole(text)), 256)


class DigestIndex:
    """One row for each different text seen so far, bucketed and sorted by its digest.

    The folder outlives the session; opening it again goes on from what it holds. ``admit``
    takes one batch at a time and is the only writer.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = "digest_index_" + hashlib.sha1(folder.encode()).hexdigest()[:16]
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, doc_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{folder}'""")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Decide for each row of ``docs`` (doc_id, text) whether it stays, and index new texts.

        Returns digest, doc_id, keep_id, group_size and kept, one row per input row.

        * Of equal texts within the batch the largest doc_id stays; a text that an earlier batch
          brought keeps the document of that batch, and all its rows here go.
        * Null texts equal empty ones. A null doc_id is smaller than any other.
        * Where a doc_id repeats with the same text, one of these rows stays.
        * ``group_size`` counts the rows of this batch with that text.
        """
        rows = stored(docs.select("doc_id", text_digest("text").alias("digest"),
                                  F.monotonically_increasing_id().alias("row")), "digests")
        # Written, since Spark would else join with the index before it reduces copies to one row.
        groups = stored(rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("best"),
                                                   F.count("*").alias("group_size")), "text-groups")
        index = self.spark.table(self.name)
        fresh = stored(groups.join(index.hint("merge"), "digest", "left_anti"), "new-digests")
        known = groups.join(index.withColumnRenamed("doc_id", "keep_id").hint("merge"), "digest")
        # A written table, so that the join below can split a digest that very many rows share.
        verdicts = stored(
            fresh.select("digest", "group_size", F.col("best.doc_id").alias("keep_id"),
                         F.col("best.row").alias("keep_row"))
            .unionByName(known.select("digest", "group_size", "keep_id",
                                      F.lit(None).cast("long").alias("keep_row"))), "verdicts")
        (fresh.select("digest", F.col("best.doc_id").alias("doc_id"))
         .repartition(self.buckets, "digest").write.insertInto(self.name))
        return rows.join(verdicts, "digest").select(
            "digest", "doc_id", "keep_id", "group_size",
            F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """What a new index decides about every row of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    decided = DigestIndex(spark, new_folder(spark, "digest-index")).admit(docs)
    return decided.select("doc_id", "keep_id", "group_size", "kept",
                          F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that the index lets stay, with all their columns."""
    stay = index.admit(docs).where("kept").select(F.col("digest").alias("stay_digest"),
                                                  F.col("doc_id").alias("stay_id"))
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                         text_digest("text").alias("digest"))
    return (packed.join(stay, (F.col("digest") == F.col("stay_digest"))
                        & F.col("id").eqNullSafe(F.col("stay_id")), "left_semi")
            .dropDuplicates(["digest", "id"]).select("doc.*"))
