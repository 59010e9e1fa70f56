"""How the weekly runs themselves went: health, state of each source, and baselines.

``run_steps`` logs attempts at steps. Of the attempts at a step on one day the last one counts, so
a second run can mend what the first one missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.functions.times import utc_date
from threatlake.operators.dedup import last_in_feed
from threatlake.operators.periods import period_end_of
from threatlake.plans.metrics import HEADLINE_METRICS, period_metrics
from threatlake.plans.tables import Tables

SOURCE_TABLES = ["cve_feed", "kev_feed", "c2_feed", "url_feed", "phish_feed", "ioc_feed", "breach_feed",
                 "ransom_post_feed", "ransom_group_feed", "cidr_lines", "lookups"]


def last_attempts(t: Tables) -> DataFrame:
    """The last attempt per run date, step and target, with its ``word`` and whether it is ``bad``."""
    steps = t.land.raw("run_steps").withColumn("run_date", utc_date(F.col("fetched_at")))
    return last_in_feed(steps, ["run_date", "step", "target"]).withColumn(
        "word", F.substring_index("outcome", ":", 1)).withColumn(
        "bad", ~F.coalesce(F.col("word").isin("ok", "skipped"), F.lit(False)))


def run_health_table(t: Tables) -> DataFrame:
    reported = (F.col("step") == "report") & (F.col("target") == "json") & (F.col("word") == "ok")
    return last_attempts(t).groupBy("run_date").agg(
        F.when(F.count_if(reported) == 0, "failed").when(F.count_if("bad") > 0, "partial")
        .otherwise("success").alias("health"),
        F.sort_array(F.collect_set(F.when((F.col("step") == "fetch") & F.col("bad"), F.col("target"))))
        .alias("failed_sources"))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Per run: success, partial or failed, and the sources that could not be fetched."""
    return run_health_table(Tables(spark, root))


def source_status_table(t: Tables, runs: DataFrame) -> DataFrame:
    """State of every source on each run date of ``runs``."""
    runs = runs.select("run_date", F.explode(F.array(*map(F.lit, SOURCE_TABLES))).alias("source"))
    fetches = last_attempts(t).where("step = 'fetch'").select(
        "run_date", F.col("target").alias("source"), "outcome", "word", "bad")
    landed = reduce(DataFrame.union, [t.runs(name).select("run_date", F.lit(name).alias("source"), F.lit(True).alias("landed"))
                                      for name in SOURCE_TABLES])
    status = (F.when(F.col("bad"), "failed").when(F.col("landed"), "landed")
              .when(F.col("bad").isNull() | (F.col("word") == "skipped"), "skipped").otherwise("empty"))
    return (runs.join(fetches, ["run_date", "source"], "left").join(landed, ["run_date", "source"], "left")
            .withColumn("status", status)
            .select("run_date", "source", "status",
                    F.when(F.col("status").isin("failed", "skipped") & F.col("outcome").contains(":"),
                           F.expr("substr(outcome, instr(outcome, ':') + 1)")).alias("reason")))


def source_status(spark: SparkSession, root: str) -> DataFrame:
    """Per run and source: landed, empty, skipped or failed, with the reason of the last two.

    A failed fetch counts as failed even if some of its items landed.
    """
    t = Tables(spark, root)
    return source_status_table(t, last_attempts(t).select("run_date").distinct())


def run_states(t: Tables) -> DataFrame:
    """Per run date: ``status`` with ``failed_sources``, the state of each source, and how long the steps took.

    The logged steps decide, as in :func:`run_health`. A run date without any is a success if all
    sources landed, else partial, and has no durations. Attempts that never ended count no seconds.
    """
    steps = t.land.raw("run_steps").withColumn("run_date", utc_date(F.col("fetched_at"))).dropDuplicates(["fetch_id", "pos"])
    took = steps.groupBy("run_date", "step").agg(F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("took")).groupBy("run_date").agg(
        F.map_from_entries(F.collect_list(F.struct("step", "took"))).alias("step_seconds"), F.sum("took").alias("seconds"))
    everyone = t.all_run_dates.union(steps.select("run_date")).distinct()
    sources = source_status_table(t, everyone).groupBy("run_date").agg(
        F.map_from_entries(F.collect_list(F.struct("source", F.concat_ws(":", "status", "reason")))).alias("sources_status"),
        F.bool_and(F.col("status") == "landed").alias("all_landed"))
    return (sources.join(run_health_table(t), "run_date", "left").join(took, "run_date", "left")
            .select("run_date", F.coalesce("health", F.when(F.col("all_landed"), "success").otherwise("partial")).alias("status"),
                    F.coalesce("failed_sources", F.array().cast("array<string>")).alias("failed_sources"),
                    "sources_status", "step_seconds", "seconds"))


def baseline_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the latest earlier run that did not fail, and the headline counts of its date.

    Without such a run all columns but the run date are null.
    """
    t = Tables(spark, root)
    # One row per run date, so an unpartitioned window is small.
    earlier = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    runs = run_health_table(t).select("run_date", F.last(
        F.when(F.col("health") != "failed", F.col("run_date")), ignorenulls=True).over(earlier).alias("baseline"))
    counts = period_metrics(t).select("period_end", *HEADLINE_METRICS)
    return runs.withColumn("period_end", period_end_of(F.col("baseline"))).join(counts, "period_end", "left").select(
        "run_date", "baseline",
        *(F.when(F.col("baseline").isNotNull(), F.coalesce(m, F.lit(0))).alias(m) for m in HEADLINE_METRICS))
