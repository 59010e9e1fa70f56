"""Vulnerability and exploited-catalog jobs: records, period tables, rankings, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.functions.numbers import round_half_even, share_pct
from threatlake.functions.times import plus_days, utc_date, whole_days
from threatlake.operators.asof import asof_join
from threatlake.operators.labels import cwe_names
from threatlake.operators.periods import assign_periods, period_end_of
from threatlake.operators.dedup import first_in_feed, greatest_then_first, last_in_feed
from threatlake.operators.ranking import top_n
from threatlake.plans.stores import day_key, published
from threatlake.plans.tables import Tables
from threatlake.sources import records as rec

PERIOD_CVE_COLUMNS = ["period_end", "cve_id", "published_date", "last_modified_date",
                      "cvss_v3_score", "cvss_v3_severity", "description", "cwe_ids", "vendor"]
PERIOD_KEV_COLUMNS = ["period_end", "cve_id", "vendor_project", "product", "date_added",
                      "due_date", "known_ransomware_campaign_use"]


def _runs(t: Tables, feed: str) -> DataFrame:
    return t.runs(feed).select(period_end_of(F.col("run_date")).alias("period_end"))


def cve_records(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Valid vulnerability records flattened to analytic columns (one per landed item), written as a table."""
    return published(Tables(spark, root).cve_records.select(*rec.CVE_COLUMNS), root, "cve_records", store)


def kev_records(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Valid exploited-catalog entries, typed, snake-case names, notes dropped, written as a table."""
    return published(Tables(spark, root).kev_records.select(*rec.KEV_COLUMNS), root, "kev_records", store)


def period_cves(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per run: CVEs published in the period, latest version known by the run; written by period."""
    return published(Tables(spark, root).period_cves.select(*PERIOD_CVE_COLUMNS), root, "period_cves", store,
                     period=day_key("period_end"))


def period_kev(spark: SparkSession, root: str) -> DataFrame:
    """Per run: catalog additions dated in the period, first listing per CVE winning."""
    return Tables(spark, root).period_kev.select(*PERIOD_KEV_COLUMNS)


def top_cves_rows(t: Tables, n: int = 10) -> DataFrame:
    """The highest-scored rows of each period, with ``rank``."""
    order = [F.col("cvss_v3_score").desc_nulls_first(), F.col("published_date").desc_nulls_first(),
             F.col("cve_id").asc_nulls_first()]
    return top_n(t.period_cves, ["period_end"], order, n)


def top_cves_table(t: Tables) -> DataFrame:
    return top_cves_rows(t).select("period_end", "rank", "cve_id", "cvss_v3_score", "cvss_v3_severity", "published_date",
                                   "vendor")


def top_cves(spark: SparkSession, root: str) -> DataFrame:
    """Per period: the ten highest-scored CVEs (nulls first, then newest, then id)."""
    return top_cves_table(Tables(spark, root))


def top_vendors_table(t: Tables, n: int = 10) -> DataFrame:
    counts = (t.period_cves.filter(F.col("vendor").isNotNull())
              .groupBy("period_end", "vendor").agg(F.count(F.lit(1)).alias("count")))
    return top_n(counts, ["period_end"], [F.col("count").desc(), F.col("vendor").asc()], n
                 ).select("period_end", "rank", "vendor", "count")


def top_vendors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per period: vendors with the most CVEs published (ties by vendor text)."""
    return top_vendors_table(Tables(spark, root), n)


def cwe_distribution_table(t: Tables) -> DataFrame:
    occ = t.period_cves.select("period_end", F.explode("cwe_ids").alias("cwe"))
    counts = occ.groupBy("period_end", "cwe").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("period_end").agg(F.sum("count").alias("_total"))
    ranked = top_n(counts.join(totals, "period_end"), ["period_end"],
                   [F.col("count").desc(), F.col("cwe").asc()], None)
    named = cwe_names(ranked, "cwe", t.land.raw("label_dims"), "name")
    return named.select("period_end", "rank", "cwe", "name", "count",
                        share_pct(F.col("count"), F.col("_total")).alias("share"))


def cwe_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per period: weakness occurrences (repeats count) with name and share, ranked."""
    return cwe_distribution_table(Tables(spark, root))


def cve_severity_counts_table(t: Tables) -> DataFrame:
    agg = t.period_cves.groupBy("period_end").agg(
        F.count_if(F.col("cvss_v3_severity") == "CRITICAL").alias("critical"),
        F.count_if(F.col("cvss_v3_severity") == "HIGH").alias("high"))
    out = _runs(t, "cve_feed").join(agg, "period_end", "left").fillna(0, ["critical", "high"])
    return out.select("period_end", "critical", "high",
                      share_pct(F.col("critical"), F.col("critical") + F.col("high"))
                      .alias("critical_share"))


def cve_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per period: critical and high CVEs and the critical share of the two."""
    return cve_severity_counts_table(Tables(spark, root))


def kev_counts_table(t: Tables) -> DataFrame:
    agg = t.period_kev.groupBy("period_end").agg(
        F.count(F.lit(1)).alias("new_kev"),
        F.count_if(F.col("due_date") <= plus_days(F.col("period_end"), 7)).alias("urgent"),
        F.count_if(F.col("known_ransomware_campaign_use") == "Known").alias("ransomware"))
    return (_runs(t, "kev_feed").join(agg, "period_end", "left")
            .fillna(0, ["new_kev", "urgent", "ransomware"])
            .select("period_end", "new_kev", "urgent", "ransomware"))


def kev_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per period: new catalog entries, urgent ones (due within a week), ransomware-linked."""
    return kev_counts_table(Tables(spark, root))


def time_to_kev_table(t: Tables) -> DataFrame:
    crit = t.period_cves.filter(F.col("cvss_v3_severity") == "CRITICAL").select(
        "period_end", "cve_id", "published_date")
    pairs = crit.join(t.period_kev.select("period_end", "cve_id", "date_added"),
                      ["period_end", "cve_id"])
    days = pairs.select("period_end", whole_days(F.col("published_date"), F.col("date_added"))
                        .alias("days"))
    agg = days.groupBy("period_end").agg(
        F.count(F.lit(1)).alias("sample_size"), F.avg("days").alias("_mean"),
        F.median("days").alias("_median"))
    return (_runs(t, "cve_feed").join(agg, "period_end", "left")
            .select("period_end", F.coalesce(F.col("sample_size"), F.lit(0)).alias("sample_size"),
                    round_half_even(F.col("_mean"), 1).alias("mean_days"),
                    round_half_even(F.col("_median"), 1).alias("median_days")))


def time_to_kev(spark: SparkSession, root: str) -> DataFrame:
    """Per period: mean and median whole days from publication of critical CVEs to their
    catalog listing."""
    return time_to_kev_table(Tables(spark, root))


def remediation_window(spark: SparkSession, root: str) -> DataFrame:
    """Per period: mean whole days from catalog listing to remediation due date."""
    t = Tables(spark, root)
    agg = t.period_kev.groupBy("period_end").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(whole_days(F.col("date_added"), F.col("due_date"))).alias("_mean"))
    return (_runs(t, "kev_feed").join(agg, "period_end", "left")
            .select("period_end", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
                    round_half_even(F.col("_mean"), 1).alias("mean_days")))


def cvss_histogram(spark: SparkSession, root: str, bins: int = 4, min_scores: int = 6) -> DataFrame:
    """Per period with enough scores: equal-width bins from min to max, empty bins kept."""
    t = Tables(spark, root)
    scores = t.period_cves.filter(F.col("cvss_v3_score").isNotNull()).select(
        "period_end", F.col("cvss_v3_score").alias("x"))
    stats = scores.groupBy("period_end").agg(F.count(F.lit(1)).alias("_n"), F.min("x").alias("lo"),
                                             F.max("x").alias("hi")).filter(F.col("_n") >= min_scores)
    stats = stats.withColumn("width", F.when(F.col("hi") == F.col("lo"), F.lit(1.0))
                             .otherwise((F.col("hi") - F.col("lo")) / bins))
    binned = scores.join(stats, "period_end").select(
        "period_end", F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")),
                              F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("period_end", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("period_end", "lo", "width",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["period_end", "bin"], "left").select(
        "period_end", "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def _with_epss(t: Tables, df: DataFrame, columns=("epss_score", "epss_percentile")) -> DataFrame:
    req = df.withColumn("_r", utc_date(F.col("period_end")))
    return asof_join(req, "cve_id", "_r", t.epss, "cve_id", list(columns), prefix="_e_").drop("_r")


def enriched_cves_table(t: Tables, cves: DataFrame | None = None) -> DataFrame:
    """Enrichment of ``cves``, rows of the period table; all of them by default."""
    kev = t.period_kev.select("period_end", "cve_id", F.col("date_added").alias("kev_date_added"),
                              F.col("known_ransomware_campaign_use").alias("_use"),
                              F.lit(True).alias("_kev"))
    j = (t.period_cves if cves is None else cves).join(kev, ["period_end", "cve_id"], "left")
    j = _with_epss(t, j)
    return j.select(
        "period_end", "cve_id", round_half_even(F.col("cvss_v3_score"), 1).alias("score"),
        F.coalesce(F.col("_kev"), F.lit(False)).alias("is_kev"),
        F.coalesce(F.col("_use") == "Known", F.lit(False)).alias("is_ransomware"),
        "kev_date_added", F.col("_e_epss_score").alias("epss_score"),
        F.col("_e_epss_percentile").alias("epss_percentile"),
        F.get(F.col("cwe_ids"), 0).alias("cwe"))


def enriched_cves(spark: SparkSession, root: str) -> DataFrame:
    """Per period: CVEs with catalog status, exploitation probability as of the run,
    first weakness and the score rounded to one decimal."""
    return enriched_cves_table(Tables(spark, root))


def enriched_kev(spark: SparkSession, root: str) -> DataFrame:
    """Per period: catalog additions with exploitation probability and ransomware flag."""
    t = Tables(spark, root)
    j = _with_epss(t, t.period_kev, ["epss_score"])
    return j.select("period_end", "cve_id", "vendor_project", "product", "due_date",
                    F.col("_e_epss_score").alias("epss_score"),
                    (F.col("known_ransomware_campaign_use") == "Known").alias("ransomware_known_use"))


def kev_items(spark: SparkSession, root: str) -> DataFrame:
    """Per period: display rows of catalog additions with the days left until they are due."""
    t = Tables(spark, root)
    return _with_epss(t, t.period_kev, ["epss_score"]).select(
        "period_end", "cve_id", "vendor_project", "product", "date_added", "due_date",
        whole_days(F.col("period_end"), F.col("due_date")).alias("due_in_days"),
        F.col("_e_epss_score").alias("epss_score"),
        F.coalesce(F.col("known_ransomware_campaign_use") == "Known", F.lit(False)).alias("ransomware_known_use"))


def cve_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every record version that changed the score or severity of its vulnerability."""
    versions = first_in_feed(Tables(spark, root).cve_rows, ["cve_id", "last_modified_date"])
    in_turn = Window.partitionBy("cve_id").orderBy("last_modified_date")
    before = F.lag(F.struct("cvss_v3_score", "cvss_v3_severity")).over(in_turn)
    return (versions.withColumn("_old", before).where(F.col("_old").isNotNull())
            .where(~(F.col("_old.cvss_v3_score").eqNullSafe(F.col("cvss_v3_score"))
                     & F.col("_old.cvss_v3_severity").eqNullSafe(F.col("cvss_v3_severity"))))
            .select("cve_id", "last_modified_date", "run_date", F.col("_old.cvss_v3_score").alias("old_score"),
                    F.col("cvss_v3_score").alias("new_score"), F.col("_old.cvss_v3_severity").alias("old_severity"),
                    F.col("cvss_v3_severity").alias("new_severity")))


def exploit_priority(spark: SparkSession, root: str, min_points: int = 5) -> DataFrame:
    """Per period: priority band from exploitation probability and the score-probability
    point set (only when the period has enough points)."""
    e = enriched_cves_table(Tables(spark, root))
    both = F.col("score").isNotNull() & F.col("epss_score").isNotNull()
    points = e.groupBy("period_end").agg(F.count_if(both).alias("_points"))
    j = e.join(points, "period_end")
    return j.select(
        "period_end", "cve_id", "score", "epss_score",
        F.when(F.col("epss_score") > 0.5, "high").when(F.col("epss_score") > 0.1, "medium")
         .when(F.col("epss_score").isNotNull(), "low").alias("band"),
        (both & (F.col("_points") >= min_points)).alias("in_scatter"))


def epss_high_priority(spark: SparkSession, root: str) -> DataFrame:
    """Per period: CVEs whose exploitation probability exceeds one half."""
    t = Tables(spark, root)
    j = _with_epss(t, t.period_cves, ["epss_score"])
    counts = j.groupBy("period_end").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_e_epss_score") > 0.5).alias("high"))
    return _runs(t, "cve_feed").join(counts, "period_end", "left").na.fill(0, ["rows", "high"])


def enrichment_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per period: distinct CVE ids that need an exploitation-probability lookup."""
    t = Tables(spark, root)
    return (top_cves_table(t).select("period_end", "cve_id")
            .union(t.period_kev.select("period_end", "cve_id")).distinct())


def backfill_periods(t: Tables, periods: int) -> DataFrame:
    """``period`` (from 1, oldest first) and ``run_date`` of the weekly periods that end at the last run
    date of the CVE feed."""
    as_of = t.runs("cve_feed").agg(F.max("run_date").alias("_as_of")).where("_as_of is not null")
    return as_of.select(F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("_back"),
                        "_as_of").select(
        (F.lit(periods) - F.col("_back")).alias("period"),
        F.date_sub(F.col("_as_of"), F.col("_back") * 7).alias("run_date"))


def backfill_table(t: Tables, periods: int = 8) -> DataFrame:
    """CVE and catalog membership for the last ``periods`` weekly periods."""
    ends = backfill_periods(t, periods)
    # as_of is the last landing day, so every record has landed by it.
    cves = assign_periods(t.cve_rows, "published_date", ends.select("run_date"), 7, landed_by=None)
    cves = greatest_then_first(cves, ["period_end", "cve_id"], "last_modified_date")
    kev = assign_periods(first_in_feed(t.kev_rows, ["cve_id"]), "date_added",
                         ends.select("run_date"), 7, landed_by=None)
    period_ids = ends.select("period", period_end_of(F.col("run_date")).alias("period_end"))
    both = (cves.select("period_end", F.lit("cves").alias("source"), "cve_id")
            .unionByName(kev.select("period_end", F.lit("kev").alias("source"), "cve_id")))
    return both.join(F.broadcast(period_ids), "period_end").select(
        "period", "period_end", "source", "cve_id")


def backfill_history(spark: SparkSession, root: str, store: str | None = None, periods: int = 8) -> DataFrame:
    """CVE and catalog history for the weekly periods ending at the last run date.

    Every period and source is written, also one without rows: each has one row without an id,
    which readers skip. The run log stays as it is.
    """
    t = Tables(spark, root)
    written = backfill_periods(t, periods).select(
        "period", period_end_of(F.col("run_date")).alias("period_end"),
        F.explode(F.array(F.lit("cves"), F.lit("kev"))).alias("source"), F.lit(None).cast("string").alias("cve_id"))
    return published(backfill_table(t, periods).unionByName(written), root, "backfill_history", store,
                     of_source=F.col("source"), of_period=day_key("period_end")).where("cve_id is not null")


def product_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per affected product: its vulnerabilities, how many are critical, exploited or used for ransom, and the worst scores.

    The latest version of each vulnerability names its products. Rows are reduced per vulnerability before
    they are dealt by product.
    """
    t = Tables(spark, root)
    checked = rec.valid(rec.check_cves(t.rows("cve_feed")), ["cve_id", "last_modified_date", "cvss_v3_score", "cvss_v3_severity",
                                                             "products", "fetched_at", "fetch_id", "pos"])
    latest = greatest_then_first(checked, ["cve_id"], "last_modified_date").where(F.size("products") > 0)
    listed = first_in_feed(t.kev_rows, ["cve_id"]).select(
        "cve_id", F.lit(True).alias("listed"), (F.col("known_ransomware_campaign_use") == "Known").alias("ransom"))
    scores = last_in_feed(t.epss, ["cve_id"]).select("cve_id", "epss_score")
    return (latest.join(listed, "cve_id", "left").join(scores, "cve_id", "left")
            .select("*", F.inline("products")).groupBy("vendor", "product").agg(
                F.count("*").alias("vulnerabilities"), F.count_if(F.col("cvss_v3_severity") == "CRITICAL").alias("critical"),
                F.count_if("listed").alias("exploited"), F.count_if("ransom").alias("ransomware"),
                F.max("cvss_v3_score").alias("max_score"), F.max("epss_score").alias("max_epss")))
