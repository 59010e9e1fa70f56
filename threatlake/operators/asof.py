"""As-of lookups: the latest landed answer per key as of a run date.

Answers are first reduced to the last one per key and landing day, then given a
validity interval ``[run_date, next answered day)``.  A request (key, R) then joins on
the key and keeps the one answer whose interval contains R.  Per key the answer side
holds at most one row per landing day, so the join fans out by a bounded amount and
needs no cumulative (runs x answers) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlake.operators.dedup import last_in_feed


def answer_intervals(answers: DataFrame, key: str) -> DataFrame:
    """Last answer per (key, run_date) plus ``valid_to``: the key's next answered day."""
    daily = last_in_feed(answers, [key, "run_date"])
    w = Window.partitionBy(key).orderBy("valid_from")
    return (daily.withColumnRenamed("run_date", "valid_from")
            .withColumn("valid_to", F.lead("valid_from").over(w)))


def asof_join(requests: DataFrame, req_key: str, req_date: str, answers: DataFrame,
              ans_key: str, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Left-join to each request the latest answer with the same key landed on or before
    ``req_date``.  Adds ``columns`` of the answer (renamed with ``prefix``) and a boolean
    ``<prefix>answered``."""
    iv = answer_intervals(answers, ans_key).select(
        F.col(ans_key).alias("_ak"), "valid_from", "valid_to",
        *[F.col(c).alias(prefix + c) for c in columns], F.lit(True).alias(prefix + "answered"))
    cond = ((F.col(req_key) == F.col("_ak")) & (F.col("valid_from") <= F.col(req_date))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(req_date))))
    out = requests.join(iv, cond, "left").drop("_ak", "valid_from", "valid_to")
    return out.withColumn(prefix + "answered", F.coalesce(F.col(prefix + "answered"), F.lit(False)))
