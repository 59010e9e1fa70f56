"""Top-k per group with explicit tie-breaking and a ``rank`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int | None,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n per group under ``order`` (all rows when ``n`` is None).

    With a limit, Spark keeps only the best n rows per group inside each task before the
    shuffle, so a period with millions of rows ships at most n rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked if n is None else ranked.filter(F.col(rank) <= n)
