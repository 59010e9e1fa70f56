"""Count-and-share breakdowns per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.numbers import share_pct
from threatlake.operators.ranking import top_n


def share_breakdown(values: DataFrame, group: str, value: str, n: int = 10,
                    small_sample_gate: bool = True) -> DataFrame:
    """Count per (group, value), share of the group's total, top ``n`` (ties by value).

    Null and '' values are skipped.  With ``small_sample_gate`` a group whose kept values
    are at most 2 distinct ones, each seen once, gives no rows.  Counts are aggregated
    map-side first; the per-group totals are a second, tiny aggregation joined back.
    """
    kept = values.filter(F.col(value).isNotNull() & (F.col(value).cast("string") != ""))
    counts = kept.groupBy(group, value).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy(group).agg(
        F.sum("count").alias("_total"), F.count(F.lit(1)).alias("_distinct"),
        F.max("count").alias("_max"))
    if small_sample_gate:
        totals = totals.filter(~((F.col("_distinct") <= 2) & (F.col("_max") == 1)))
    joined = counts.join(totals, group)
    ranked = top_n(joined, [group], [F.col("count").desc(), F.col(value).asc()], n)
    return ranked.select(group, "rank", F.col(value).alias("value"), "count",
                         share_pct(F.col("count"), F.col("_total")).alias("share"))
