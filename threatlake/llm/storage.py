"""Intermediate tables in the folder that every machine of a cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from threatlake.session import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that nothing has used yet, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once and read back.

    Later steps read the written rows, so they neither repeat the work nor depend on the
    executors that did it, and values such as partition numbers stay as they were drawn.
    """
    folder = new_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
