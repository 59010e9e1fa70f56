"""Headline metrics per period, their trends and history, and the KPI row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.functions.numbers import round_half_even
from threatlake.operators.periods import period_end_of
from threatlake.plans import addresses, ransomware, urls, vulnerabilities
from threatlake.plans.stores import read_stored
from threatlake.plans.tables import Tables
from threatlake.session import default_store

HEADLINE_METRICS = ["critical", "new_kev", "active_c2", "online_urls", "families", "groups",
                    "victims"]
METRIC_FEEDS = ("cve_feed", "kev_feed", "c2_feed", "url_feed", "phish_feed", "ioc_feed",
                "ransom_post_feed")


def period_metrics(t: Tables) -> DataFrame:
    """One wide row per period: every count the KPI row needs, 0 where a source has no row.

    Periods are the run dates of the feeds the metrics read.  Each per-period source is
    planned once and joined on ``period_end`` (all are one row per run date, so the joins
    are tiny), instead of being re-planned once per metric.
    """
    grid = reduce(DataFrame.union, map(t.runs, METRIC_FEEDS)).distinct().select(
        period_end_of(F.col("run_date")).alias("period_end"))
    parts = [
        vulnerabilities.cve_severity_counts_table(t).select("period_end", "critical", "high"),
        vulnerabilities.kev_counts_table(t).select("period_end", "new_kev", "urgent", "ransomware"),
        urls.active_threat_counts_table(t).select("period_end", "active_c2", "online_urls",
                                                  "url_pool"),
        addresses.malware_family_count_table(t).select("period_end", "families"),
        ransomware.ransomware_totals_table(t).select("period_end", "groups", "victims"),
    ]
    wide = grid
    for part in parts:
        wide = wide.join(part, "period_end", "left")
    counts = ["critical", "high", "new_kev", "urgent", "ransomware", "active_c2", "online_urls",
              "url_pool", "families", "groups", "victims"]
    return wide.select("period_end", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                       for c in counts])


def headline_values(t: Tables) -> DataFrame:
    """(period_end, metric, value) for the seven headline metrics; missing values are 0."""
    return period_metrics(t).unpivot("period_end", HEADLINE_METRICS, "metric", "value")


def trend_pct(value: Column, previous: Column) -> Column:
    """(value - previous) / previous * 100 at 2 decimals; null if previous is null or 0."""
    return F.when(previous.isNull() | (previous == 0), F.lit(None).cast("double")).otherwise(
        round_half_even((value - previous) / previous.cast("double") * 100, 2))


def kpi_trends_table(t: Tables) -> DataFrame:
    # The metric table has one row per (run date, metric): a handful of rows per day.
    w = Window.partitionBy("metric").orderBy("period_end")
    v = headline_values(t).withColumn("previous", F.lag("value").over(w))
    return v.select("period_end", "metric", "value", "previous",
                    trend_pct(F.col("value"), F.col("previous")).alias("trend_pct"))


def kpi_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per period and headline metric: value, previous period's value and percent change."""
    return kpi_trends_table(Tables(spark, root))


def kpi_history(spark: SparkSession, root: str, points: int = 8) -> DataFrame:
    """Per period and headline metric: up to ``points`` recent values, oldest first."""
    w = Window.partitionBy("metric").orderBy("period_end").rowsBetween(-(points - 1), 0)
    v = headline_values(Tables(spark, root))
    return v.select("period_end", "metric", F.collect_list("value").over(w).alias("series"))


def list_per_period(df: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Per period, an array of structs ordered by rank (groups are top-n bounded)."""
    return df.groupBy("period_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", *fields))).alias(name))


def period_facts(t: Tables) -> DataFrame:
    """Per period: its counts, mean time to listing and top lists. None depends on another period."""
    ttk = vulnerabilities.time_to_kev_table(t).select("period_end", "mean_days")
    countries = list_per_period(addresses.top_countries_table(t), ["country", "count"], "top_countries")
    vendors = list_per_period(vulnerabilities.top_vendors_table(t), ["vendor", "count"], "top_vendors")
    cwes = list_per_period(vulnerabilities.cwe_distribution_table(t).filter(F.col("rank") <= 10), ["cwe", "count"],
                           "cwe_distribution")
    facts = reduce(lambda a, b: a.join(b, "period_end", "left"), [period_metrics(t), ttk, countries, vendors, cwes])
    return facts.withColumns({c: F.coalesce(c, F.array()) for c in ("top_countries", "top_vendors", "cwe_distribution")})


def kpi_rows(facts: DataFrame) -> DataFrame:
    """KPI rows from the facts of all periods: each headline count with its trend against the period before."""
    # One row per run date: an unpartitioned window over it orders a few hundred rows.
    order = Window.orderBy("period_end")
    trend = lambda metric: trend_pct(F.col(metric), F.lag(metric).over(order))
    named = {"cve_critical": "critical", "kev_new": "new_kev", "c2_active": "active_c2", "malicious_url": "online_urls",
             "malware_families": "families", "ransomware_active_groups": "groups"}
    headline = {name: [F.col(metric).alias(f"{name}_count"), trend(metric).alias(f"{name}_trend_pct")]
                for name, metric in named.items()}
    return facts.select(
        "period_end", *headline["cve_critical"], F.col("high").alias("cve_high_count"), *headline["kev_new"],
        F.col("urgent").alias("kev_urgent_count"), F.col("ransomware").alias("kev_ransomware_count"),
        F.col("mean_days").alias("mean_time_to_kev_days"), *headline["c2_active"], *headline["malicious_url"],
        *headline["malware_families"], *headline["ransomware_active_groups"],
        F.col("victims").alias("ransomware_victim_count"), trend("victims").alias("ransomware_victim_count_trend_pct"),
        "top_countries", "top_vendors", "cwe_distribution")


def report_kpis_table(t: Tables) -> DataFrame:
    return kpi_rows(period_facts(t))


def updated_kpis(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The KPI rows of all periods, where only those of new run dates are computed.

    ``store`` (by default a folder under the shared checkpoint folder) keeps the facts of earlier periods. Of the
    snapshot and indicator feeds just the new days are read. A run date counts as done once it is stored, so
    call this when all its files have landed.
    """
    path, everything = store or default_store(spark, root, "period_facts"), Tables(spark, root)
    wanted = {r["run_date"] for r in reduce(DataFrame.union, map(everything.runs, METRIC_FEEDS)).distinct().collect()}
    stored = {r["run_date"] for r in read_stored(spark, f"{path}/done", "run_date date").collect()}
    if new := wanted - stored:
        period_facts(Tables(spark, root, only=new)).write.mode("append").parquet(f"{path}/facts")
        # Last, so that a run that stops halfway is done again; its rows then count once.
        spark.createDataFrame([(day,) for day in new], "run_date date").write.mode("append").parquet(f"{path}/done")
    if not wanted | stored:
        return report_kpis_table(everything)
    return kpi_rows(spark.read.parquet(f"{path}/facts").dropDuplicates(["period_end"]))


def report_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per period: the KPI row (ten counts, seven trends, mean time to listing, three
    top lists)."""
    return report_kpis_table(Tables(spark, root))
