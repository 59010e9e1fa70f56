"""Weekly periods.

A run date R is a UTC date on which a feed landed.  Its period is
``[period_end - N days, period_end]`` with ``period_end`` = R at 00:00 UTC, both ends
inclusive, so a row on a boundary belongs to two periods.  Rows are assigned to periods
with an equi-join: each row lists the (at most N + 1) calendar days whose period could
contain it, and those days are joined to the run dates.  No range join, no cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.times import MICROS_PER_DAY, utc_date, utc_midnight


def period_end_of(run_date: Column) -> Column:
    """``period_end`` timestamp of a run date (midnight UTC)."""
    return utc_midnight(run_date)


def assign_periods(df: DataFrame, ts: str, runs: DataFrame, days: int = 7,
                   landed_by: str | None = "run_date") -> DataFrame:
    """Pair each row with every run date R whose window ``[R - days, R]`` contains ``ts``.

    ``landed_by`` names the row's own landing date; a row is only seen by runs on or
    after the day it landed.  Adds ``period_end``.  ``runs`` holds one row per calendar
    day at most, so broadcasting it is bounded by the length of the feed's history.
    """
    micros = F.unix_micros(F.col(ts))
    # First candidate day: the day of ts if ts is midnight, else the next day.
    first = F.date_from_unix_date(
        F.ceil(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    last = utc_date(F.timestamp_micros(micros + F.lit(days * MICROS_PER_DAY)))
    candidates = df.withColumn("_cand", F.explode(F.sequence(first, last)))
    r = runs.select(F.col("run_date").alias("_cand"))
    joined = candidates.join(F.broadcast(r), "_cand")
    if landed_by:
        joined = joined.filter(F.col(landed_by) <= F.col("_cand"))
    return joined.withColumn("period_end", period_end_of(F.col("_cand"))).drop("_cand")


def in_window(ts: Column, period_end: Column, days: int) -> Column:
    """``period_end - days <= ts <= period_end``."""
    start = F.timestamp_micros(F.unix_micros(period_end) - F.lit(days * MICROS_PER_DAY))
    return (ts >= start) & (ts <= period_end)
