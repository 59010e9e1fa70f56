"""Deterministic deduplication.

``dropDuplicates`` keeps an arbitrary row, so every "which row wins" rule is an explicit
ordering and ``row_number() = 1``.  Spark plans that filter as a window group limit that
already keeps one row per key inside each map task, before the shuffle, so a hot key
costs one row per task, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_ORDER = ("fetched_at", "fetch_id", "pos")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_in_feed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First row per key in feed order."""
    return keep_first(df, keys, [F.col(c).asc() for c in FEED_ORDER])


def last_in_feed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Last row per key in feed order (a later answer replaces an earlier one)."""
    return keep_first(df, keys, [F.col(c).desc() for c in FEED_ORDER])


def greatest_then_first(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Row with the greatest ``version`` per key; ties go to the earliest in feed order."""
    return keep_first(df, keys, [F.col(version).desc_nulls_last()]
                      + [F.col(c).asc() for c in FEED_ORDER])


def mark_first_in_feed(df: DataFrame, keys: Sequence[str], out: str,
                       order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Add boolean ``out``: true on the first row per key in the given order."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn(out, F.row_number().over(w) == 1)
