"""Data-breach jobs: records, period table, severity, rankings and display rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.numbers import compact_count, share_pct
from threatlake.functions.text import strip_html, truncate_at_word
from threatlake.operators.asof import asof_join
from threatlake.operators.periods import period_end_of
from threatlake.operators.ranking import top_n
from threatlake.functions.times import utc_date
from threatlake.plans.tables import Tables
from threatlake.sources import records as rec

PERIOD_BREACH_COLUMNS = ["period_end", "name", "title", "domain", "breach_date", "added_date",
                         "pwn_count", "data_classes", "is_verified", "is_sensitive", "description"]

# Data classes that make a breach CRITICAL, then HIGH (exact, case-sensitive names).
CRITICAL_CLASSES = ["Passwords", "Credit cards", "Bank account numbers",
                    "Social security numbers", "PIN numbers", "Partial credit card data",
                    "CVV numbers"]
HIGH_CLASSES = ["Health records", "Medical records", "Physical addresses", "Private messages",
                "Government issued IDs", "Financial transactions", "Tax records"]
SEVERITY_ORDER = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def severity_of(classes: Column) -> Column:
    """Most sensitive class exposed: CRITICAL, HIGH, MEDIUM (any class) or LOW (none)."""
    crit = F.array(*[F.lit(c) for c in CRITICAL_CLASSES])
    high = F.array(*[F.lit(c) for c in HIGH_CLASSES])
    return (F.when(F.arrays_overlap(classes, crit), "CRITICAL")
             .when(F.arrays_overlap(classes, high), "HIGH")
             .when(F.size(classes) > 0, "MEDIUM").otherwise("LOW"))


def breach_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid breach records with defaults and typed dates."""
    return rec.valid(Tables(spark, root).breach_checked, rec.BREACH_COLUMNS)


def period_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Per run: breaches added in the period, first listing per name winning."""
    return Tables(spark, root).period_breaches.select(*PERIOD_BREACH_COLUMNS)


def top_breaches_table(t: Tables, n: int = 10) -> DataFrame:
    order = [F.col("pwn_count").desc_nulls_first(), F.col("fetched_at"), F.col("fetch_id"),
             F.col("pos")]
    return top_n(t.period_breaches, ["period_end"], order, n)


def top_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Per period: the ten largest breaches by accounts exposed (ties by feed order)."""
    return top_breaches_table(Tables(spark, root)).select(
        "period_end", "rank", "name", "title", "domain", "pwn_count", "added_date")


def breach_severity(spark: SparkSession, root: str) -> DataFrame:
    """Each period breach classified by the most sensitive data class it exposed."""
    return Tables(spark, root).period_breaches.select(
        "period_end", "name", severity_of(F.col("data_classes")).alias("severity"))


def breach_items(spark: SparkSession, root: str, summary_len: int = 140) -> DataFrame:
    """Per period: display rows for the top breaches (severity, compact count, summary)."""
    top = top_breaches_table(Tables(spark, root))
    return top.select("period_end", "rank", "name", "title",
                      severity_of(F.col("data_classes")).alias("severity"),
                      compact_count(F.col("pwn_count")).alias("accounts_short"),
                      truncate_at_word(strip_html(F.col("description")), summary_len)
                      .alias("summary"))


def breach_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per period: number of breaches added and accounts exposed (0 when none)."""
    t = Tables(spark, root)
    runs = t.runs("breach_feed").select(period_end_of(F.col("run_date")).alias("period_end"))
    agg = t.period_breaches.groupBy("period_end").agg(
        F.count(F.lit(1)).alias("breaches"), F.sum("pwn_count").alias("accounts"))
    return runs.join(agg, "period_end", "left").fillna(0, ["breaches", "accounts"])


def breach_severity_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per period: breaches per severity with share, in fixed severity order."""
    t = Tables(spark, root)
    sev = t.period_breaches.select("period_end", severity_of(F.col("data_classes")).alias("severity"))
    counts = sev.groupBy("period_end", "severity").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("period_end").agg(F.sum("count").alias("_rows"))
    order = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    return counts.join(totals, "period_end").select(
        "period_end", "severity", order.cast("int").alias("order"), "count",
        share_pct(F.col("count"), F.col("_rows")).alias("share"))


def breach_spotlight(spark: SparkSession, root: str) -> DataFrame:
    """Per period: top breaches, the largest with its external cross-check count."""
    t = Tables(spark, root)
    top = top_breaches_table(t).withColumn("_r", utc_date(F.col("period_end")))
    first = top.filter(F.col("rank") == 1)
    checked = asof_join(first, "domain", "_r", t.breach_check, "domain", ["found"], prefix="_b_")
    counts = checked.select("period_end", F.when(F.col("domain") == "", F.lit(0).cast("long"))
                            .otherwise(F.coalesce(F.col("_b_found"), F.lit(0).cast("long")))
                            .alias("_cross"), F.lit(1).alias("rank"))
    return top.join(counts, ["period_end", "rank"], "left").select(
        "period_end", "rank", "name", "domain", F.col("_cross").alias("cross_check"))
