"""From raw documents to pieces for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables of the corpus, and works
on all rows that the stage before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatlake.llm import digest_index, mixing, near_duplicates, pieces, quality_gam
from threatlake.llm.storage import new_folder, stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality_gam.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def different_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return digest_index.without_copies(docs, digest_index.DigestIndex(spark, new_folder(spark, "digest-index")))


def different_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix sources to their weights; documents taken twice come twice."""
    return mixing.mixed(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts for training."""
    return pieces.encoded(docs, pieces.read_model(spark, None))


STAGES = [
    ("quality", good_quality),
    ("exact copies", different_texts),
    ("near duplicates", different_contents),
    ("source mix", weighted_sources),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each writes its rows for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
