"""Snapshot diffs: is a key new compared with the previous non-empty snapshot?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def diff_snapshots(snapshots: DataFrame, key: str, date: str = "run_date", dates: DataFrame | None = None) -> DataFrame:
    """Add ``is_new`` to one-row-per-(date, key) snapshots.

    The previous snapshot of a date is the latest earlier date that has rows.  A key is
    new when absent from it; every key of the first snapshot is new; a key that leaves
    and returns is new again, and a null key always is.  ``dates`` may name the dates that have rows, where
    they are known more cheaply; there is one row per snapshot, so they are broadcast.  The rows of a
    key are then compared with each other in one shuffle, without reading the snapshots twice.
    """
    days = (snapshots if dates is None else dates).select(date).distinct()
    previous = days.withColumn("_previous", F.lag(date).over(Window.orderBy(date)))
    seen = F.lag(date).over(Window.partitionBy(key).orderBy(date))
    return (snapshots.withColumn("_seen", seen).join(F.broadcast(previous), date)
            .withColumn("is_new", F.col(key).isNull() | ~F.coalesce(F.col("_seen") == F.col("_previous"), F.lit(False)))
            .drop("_seen", "_previous"))
