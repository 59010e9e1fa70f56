"""Ransomware leak-site jobs: posts, group profiles, sectors, group activity, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.times import whole_days
from threatlake.operators.breakdowns import share_breakdown
from threatlake.operators.periods import period_end_of
from threatlake.operators.ranking import top_n
from threatlake.plans.tables import Tables
from threatlake.sources import records as rec

PERIOD_POST_COLUMNS = ["period_end", "fetch_id", "pos", "group_name", "group_key", "activity",
                       "country", "discovered", "in_period", "recent"]


def ransom_post_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid leak-site posts with allow-listed fields only (no victim fields)."""
    return rec.valid(Tables(spark, root).post_checked, rec.POST_COLUMNS)


def ransom_group_records(spark: SparkSession, root: str) -> DataFrame:
    """Ransomware group profiles without leak-site locations."""
    return Tables(spark, root).group_records.select(*rec.GROUP_COLUMNS)


def period_posts(spark: SparkSession, root: str) -> DataFrame:
    """Per run: posts discovered in the period or in the six weeks before its end."""
    return Tables(spark, root).period_posts.select(*PERIOD_POST_COLUMNS)


def sector_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per period: posts per victim sector with share, top ten."""
    posts = Tables(spark, root).period_posts.filter(F.col("in_period"))
    out = share_breakdown(posts, "period_end", "activity", small_sample_gate=False)
    return out.select("period_end", "rank", F.col("value").alias("activity"), "count", "share")


def group_activity_table(t: Tables, weeks: int = 6) -> DataFrame:
    p = t.period_posts
    age = whole_days(F.col("discovered"), F.col("period_end"))
    idx = F.when((F.col("discovered") <= F.col("period_end")) & (age < weeks * 7),
                 F.lit(weeks - 1) - F.floor(age / 7))
    p = p.withColumn("_idx", idx)
    first_key = F.when(F.col("in_period"), F.struct("fetched_at", "fetch_id", "pos"))
    agg = p.groupBy("period_end", "group_key").agg(
        F.count_if(F.col("in_period")).alias("posts"),
        F.min_by(F.col("group_name"), first_key).alias("display_name"),
        F.array(*[F.count_if(F.col("_idx") == i) for i in range(weeks)]).alias("weekly"))
    active = agg.filter(F.col("posts") > 0)
    prof = active.join(F.broadcast(t.group_profiles), "group_key", "left")
    ranked = top_n(prof, ["period_end"], [F.col("posts").desc(), F.col("group_key").asc()], None)
    return ranked.select(
        "period_end", "rank", "group_key", "display_name", "posts", "weekly",
        F.coalesce(F.col("victim_count_lifetime"), F.lit(0).cast("long")).alias("victim_count_lifetime"),
        F.coalesce(F.col("is_raas"), F.lit(False)).alias("is_raas"))


def group_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per period: posts per group with display name, six weekly counts and profile facts."""
    return group_activity_table(Tables(spark, root))


def ransomware_totals_table(t: Tables) -> DataFrame:
    runs = t.runs("ransom_post_feed").select(period_end_of(F.col("run_date")).alias("period_end"))
    agg = t.period_posts.filter(F.col("in_period")).groupBy("period_end").agg(
        F.count_distinct("group_key").alias("groups"), F.count(F.lit(1)).alias("victims"))
    return runs.join(agg, "period_end", "left").fillna(0, ["groups", "victims"])


def ransomware_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per period: distinct active groups and number of victim posts."""
    return ransomware_totals_table(Tables(spark, root))
