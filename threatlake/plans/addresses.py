"""Command-and-control address and indicator jobs: records, snapshots, merge, enrichment,
rankings and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.functions.numbers import share_pct
from threatlake.functions.times import utc_date
from threatlake.operators.asof import asof_join
from threatlake.operators.breakdowns import share_breakdown
from threatlake.operators.dedup import first_in_feed
from threatlake.operators.labels import country_names, techniques
from threatlake.operators.merge import MERGED_IP_COLUMNS
from threatlake.operators.periods import period_end_of
from threatlake.operators.ranking import top_n
from threatlake.plans.stores import day_key, published
from threatlake.plans.tables import Tables
from threatlake.sources import records as rec
from threatlake.sources.blocklist import NETWORK_COLUMNS

C2_DIFF_COLUMNS = ["period_end", "ip_address", "port", "status", "malware", "first_seen",
                   "last_online", "country", "as_number", "as_name", "is_new"]


def c2_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid C2 snapshot rows (address, status and times checked)."""
    return rec.valid(Tables(spark, root).c2_checked, rec.C2_COLUMNS)


def ioc_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid indicators with defaults; not deduplicated."""
    return rec.valid(Tables(spark, root).ioc_checked, rec.IOC_COLUMNS)


def blocklist_networks(spark: SparkSession, root: str) -> DataFrame:
    """Valid blocklist networks in canonical text, with family and prefix length."""
    return Tables(spark, root).networks.select(*NETWORK_COLUMNS)


def c2_snapshot_diff(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per snapshot: first row per address, flagged new against the previous snapshot; written by period."""
    return published(Tables(spark, root).c2_snapshot_diff.select(*C2_DIFF_COLUMNS), root, "c2_snapshot_diff", store,
                     period=day_key("period_end"))


def latest_ioc_per_ip(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator fetch: the most recently first-seen ip:port indicator per address."""
    return Tables(spark, root).latest_ioc_per_ip.select(
        "period_end", "ip_address", "port", "ioc_value", "malware_printable", "first_seen",
        "last_seen")


def merged_ips(spark: SparkSession, root: str) -> DataFrame:
    """Per run: C2 snapshot merged with the latest indicator per address."""
    return Tables(spark, root).merged_ips.select(*MERGED_IP_COLUMNS)


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per run: indicator addresses already in the C2 snapshot ('matched') or 'new'."""
    t = Tables(spark, root)
    c2 = t.c2_snapshot_diff.select("period_end", "ip_address", F.lit(True).alias("_c2"))
    return t.latest_ioc_per_ip.join(c2, ["period_end", "ip_address"], "left").select(
        "period_end", "ip_address",
        F.when(F.col("_c2"), F.lit("matched")).otherwise(F.lit("new")).alias("overlap"))


def blocklisted_ips(spark: SparkSession, root: str) -> DataFrame:
    """Per run: merged addresses inside any blocklisted network of the same family."""
    return Tables(spark, root).blocklisted_ips


def _flag_blocklisted(t: Tables, df: DataFrame) -> DataFrame:
    hits = t.blocklisted_ips.withColumn("_blocked", F.lit(True))
    return df.join(hits, ["period_end", "ip_address"], "left").withColumn(
        "blocklisted", F.coalesce(F.col("_blocked"), F.lit(False))).drop("_blocked")


def enriched_ips_table(t: Tables, merged: DataFrame | None = None) -> DataFrame:
    """Enrichment of ``merged``, rows of the merged addresses; all of them by default."""
    m = t.merged_ips if merged is None else merged
    m = asof_join(m, "ip_address", "run_date", t.geo, "target",
                  ["lat", "lon", "city", "asn", "country"], prefix="_g_")
    m = asof_join(m, "ip_address", "run_date", t.exposure, "target", ["ports", "vulns"],
                  prefix="_x_")
    m = asof_join(m, "ip_address", "run_date", t.reputation, "target", ["classification"],
                  prefix="_r_")
    m = _flag_blocklisted(t, m)
    m = techniques(m, F.col("malware"), t.land.raw("label_dims"), "techniques")
    return m.select(
        "period_end", "ip_address", "status", "malware",
        F.when(F.coalesce(F.col("_g_country"), F.lit("")) != "", F.col("_g_country"))
         .otherwise(F.col("country")).alias("country"),
        F.col("_g_city").alias("city"), F.col("_g_lat").alias("lat"), F.col("_g_lon").alias("lon"),
        F.col("_g_asn").alias("asn"),
        F.coalesce(F.col("_x_ports"), F.array().cast("array<bigint>")).alias("ports"),
        F.coalesce(F.col("_x_vulns"), F.array().cast("array<string>")).alias("known_cves"),
        F.col("_x_answered").alias("has_exposure"),
        F.col("_r_classification").alias("reputation"), "blocklisted", "techniques",
        "is_new", "first_seen", "last_online")


def enriched_ips(spark: SparkSession, root: str) -> DataFrame:
    """Per run: merged addresses with location, exposure, reputation, blocklist flag and
    attack techniques, each lookup as of the run date."""
    return enriched_ips_table(Tables(spark, root)).drop("is_new", "first_seen", "last_online")


def c2_items(spark: SparkSession, root: str) -> DataFrame:
    """Per run: display rows of all merged addresses in report order.

    A period may hold too many addresses to rank in one task. So addresses are ranked among those
    first seen on the same day, and the numbers of addresses on the days before are added.
    """
    t = Tables(spark, root)
    part = ["period_end", "_group", "_day"]

    def parts(df: DataFrame) -> DataFrame:
        first = F.lit(-2 ** 31)  # an unknown day comes first
        return (df.withColumn("_group", F.when(F.col("is_new").isNull(), 0).when(F.col("is_new"), 1).otherwise(2))
                .withColumn("_day", F.coalesce(-F.unix_date(utc_date(F.col("first_seen"))), first)))

    before = Window.partitionBy("period_end").orderBy("_group", "_day").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts(t.merged_ips).groupBy(*part).agg(F.count("*").alias("_n")).select(
        *part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*part).orderBy(F.col("first_seen").desc_nulls_first(), "ip_address")
    return (parts(enriched_ips_table(t)).join(counts, part)
            .withColumn("rank", (F.col("_before") + F.row_number().over(within)).cast("int"))
            .select("period_end", "rank", "ip_address", "country", "asn", F.col("malware").alias("malware_family"),
                    "first_seen", "last_online", "lat", "lon", F.col("ports").alias("open_ports"), "known_cves",
                    "has_exposure", "reputation", "blocklisted", "techniques"))


def ip_map_points(spark: SparkSession, root: str) -> DataFrame:
    """Per run: where each merged address is, by the latest successful answer as of the run."""
    t = Tables(spark, root)
    placed = asof_join(t.merged_ips.select("period_end", "run_date", "ip_address", "country"), "ip_address", "run_date",
                       t.geo, "target", ["lat", "lon", "country"], prefix="_g_")
    return placed.where("_g_lat is not null and _g_lon is not null").select(
        "period_end", "ip_address", F.col("_g_lat").alias("lat"), F.col("_g_lon").alias("lon"),
        F.when(F.col("_g_country") != "", F.col("_g_country")).otherwise(F.col("country")).alias("country"))


def exposure_cves(spark: SparkSession, root: str) -> DataFrame:
    """Per run: vulnerabilities that exposure answers report on merged addresses, with their
    entry in the exploited-vulnerability catalog as of the run."""
    t = Tables(spark, root)
    exposed = asof_join(t.merged_ips.select("period_end", "run_date", "ip_address"), "ip_address", "run_date",
                        t.exposure, "target", ["vulns"], prefix="_x_")
    found = (exposed.select("period_end", "run_date", F.explode(F.array_distinct("_x_vulns")).alias("cve_id"))
             .where("cve_id <> ''").groupBy("period_end", "run_date", "cve_id").agg(F.count("*").alias("addresses")))
    catalog = first_in_feed(t.kev_rows, ["cve_id"]).select(
        F.col("cve_id").alias("_id"), F.col("run_date").alias("_listed"), "date_added", "due_date",
        F.col("known_ransomware_campaign_use").alias("_use"))
    listed = (F.col("cve_id") == F.col("_id")) & (F.col("_listed") <= F.col("run_date"))
    return found.join(catalog, listed, "left").select(
        "period_end", "cve_id", "addresses", F.col("_id").isNotNull().alias("in_catalog"), "date_added", "due_date",
        F.coalesce(F.col("_use") == "Known", F.lit(False)).alias("ransomware"))


def top_ips_table(t: Tables, n: int = 60) -> DataFrame:
    order = [F.col("is_new").desc_nulls_first(), F.col("first_seen").desc_nulls_first(),
             F.col("ip_address").asc_nulls_first()]
    return top_n(t.merged_ips, ["period_end"], order, n)


def top_ips(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the sixty top-ranked merged addresses (indicator-only first, then new)."""
    return top_ips_table(Tables(spark, root)).select(
        "period_end", "rank", "ip_address", "is_new", "first_seen", "status", "malware",
        "country", "source")


def top_countries_table(t: Tables, n: int = 10) -> DataFrame:
    counts = (t.merged_ips.filter(F.col("country").isNotNull())
              .groupBy("period_end", "country").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("period_end").agg(F.sum("count").alias("_total"))
    ranked = top_n(counts.join(totals, "period_end"), ["period_end"],
                   [F.col("count").desc(), F.col("country").asc()], n)
    named = country_names(ranked, "country", t.land.raw("label_dims"), "country_name")
    return named.select("period_end", "rank", "country", "country_name", "count",
                        share_pct(F.col("count"), F.col("_total")).alias("share"))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the ten countries hosting most merged addresses, with share and name."""
    return top_countries_table(Tables(spark, root))


def malware_family_share(spark: SparkSession, root: str) -> DataFrame:
    """Per run: share of merged addresses per malware family, top ten."""
    return share_breakdown(Tables(spark, root).merged_ips, "period_end", "malware")


def asn_share_table(t: Tables) -> DataFrame:
    top = top_ips_table(t, 60).select("period_end", "run_date", "ip_address")
    # The latest successful answer as of the run; a later failure doesn't hide it.
    geo = asof_join(top, "ip_address", "run_date", t.geo, "target", ["asn"], prefix="_g_")
    return share_breakdown(geo.select("period_end", F.col("_g_asn").alias("asn")),
                           "period_end", "asn")


def asn_share(spark: SparkSession, root: str) -> DataFrame:
    """Per run: share of network operators among the sixty top-ranked addresses."""
    return asn_share_table(Tables(spark, root))


def _exposure_of_merged(t: Tables) -> DataFrame:
    m = t.merged_ips.select("period_end", "run_date", "ip_address")
    # The latest exposure answer as of the run; one without an ip field has no ports.
    return asof_join(m, "ip_address", "run_date", t.exposure_any, "target", ["ports"],
                     prefix="_x_")


def open_ports_breakdown(spark: SparkSession, root: str, min_addresses: int = 3) -> DataFrame:
    """Per run: most common open ports over merged addresses with exposure data, only when
    at least ``min_addresses`` addresses report ports."""
    t = Tables(spark, root)
    x = _exposure_of_merged(t)
    gate = (x.groupBy("period_end")
            .agg(F.count_if(F.coalesce(F.size("_x_ports"), F.lit(0)) > 0).alias("_with_ports"))
            .filter(F.col("_with_ports") >= min_addresses).select("period_end"))
    ports = (x.join(gate, "period_end", "left_semi")
             .select("period_end", F.explode("_x_ports").alias("port"))
             .filter(F.col("port") != 0)
             .select("period_end", F.col("port").cast("string").alias("port")))
    return share_breakdown(ports, "period_end", "port")


def cross_confirmed_ips_table(t: Tables) -> DataFrame:
    m = t.merged_ips.select("period_end", "run_date", "ip_address")
    # Signals read the latest answer as of the run, whatever it says.
    m = asof_join(m, "ip_address", "run_date", t.exposure_any, "target", ["has_ip"], prefix="_x_")
    m = asof_join(m, "ip_address", "run_date", t.reputation_any, "target", ["classification"],
                  prefix="_r_")
    m = _flag_blocklisted(t, m)
    signals = (F.col("blocklisted").cast("int")
               + F.coalesce(F.col("_x_has_ip"), F.lit(False)).cast("int")
               + F.coalesce(F.col("_r_classification") == "malicious", F.lit(False)).cast("int"))
    return m.groupBy("period_end").agg(F.count_if(signals >= 2).alias("confirmed"),
                                       F.count(F.lit(1)).alias("total"))


def cross_confirmed_ips(spark: SparkSession, root: str) -> DataFrame:
    """Per run: merged addresses confirmed by at least two of blocklist, reputation
    ('malicious') and exposure signals, and the number of addresses."""
    return cross_confirmed_ips_table(Tables(spark, root))


def malware_family_count_table(t: Tables) -> DataFrame:
    runs = t.ioc_rows.select("run_date").distinct()
    fams = (t.ioc_rows.filter(F.col("ioc_type").isin("domain", "md5_hash", "sha256_hash"))
            .groupBy("run_date").agg(F.count_distinct("malware_printable").alias("families")))
    return runs.join(fams, "run_date", "left").select(
        period_end_of(F.col("run_date")).alias("period_end"),
        F.coalesce(F.col("families"), F.lit(0)).alias("families"))


def malware_family_count(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator fetch: distinct malware names over domain and hash indicators."""
    return malware_family_count_table(Tables(spark, root))
