"""The nested report document of each period, and the stored history that runs compare with."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.functions.times import utc_date
from threatlake.operators.periods import period_end_of
from threatlake.operators.breakdowns import share_breakdown
from threatlake.plans import addresses, ransomware, urls, vulnerabilities
from threatlake.plans.breaches import severity_of, top_breaches_table
from threatlake.plans.metrics import list_per_period, report_kpis_table
from threatlake.plans.runs import run_states
from threatlake.plans.stores import new_run_token, published
from threatlake.plans.tables import Tables, prepared_tables
from threatlake.session import default_store

SCHEMA_VERSION = 1
#: What Spark raises for missing, empty and damaged folders.
UNREADABLE = (PySparkException, Py4JJavaError)


def report_document_table(t: Tables) -> DataFrame:
    k = report_kpis_table(t)
    kpis = F.struct(
        "cve_critical_count", "cve_critical_trend_pct", "cve_high_count", "kev_new_count",
        "kev_new_trend_pct", "kev_urgent_count",
        (F.col("kev_ransomware_count") > 0).alias("kev_ransomware_flag"),
        "mean_time_to_kev_days", "c2_active_count", "c2_active_trend_pct",
        "malicious_url_count", "malicious_url_trend_pct", "malware_families_count",
        "malware_families_trend_pct", "ransomware_active_groups_count",
        "ransomware_active_groups_trend_pct", "ransomware_victim_count",
        "ransomware_victim_count_trend_pct")
    first = Window.orderBy("period_end")
    base = k.select(
        "period_end",
        F.timestamp_micros(F.unix_micros("period_end") - F.lit(7 * 86_400_000_000)).alias("period_start"),
        (F.lag("period_end").over(first).isNull()).alias("is_cold_start"),
        kpis.alias("kpis"), "top_countries", "top_vendors")
    cwes = list_per_period(vulnerabilities.cwe_distribution_table(t), ["cwe", "count"], "_cwes").select(
        "period_end", F.transform("_cwes", lambda c: F.struct(c["cwe"].alias("cwe"), c["count"].alias("count")))
        .alias("_cwes"))
    # Only the listed rows are enriched.
    ranked = vulnerabilities.top_cves_rows(t)
    top_cves = ranked.select("period_end", "cve_id", "rank", "cvss_v3_score", "cvss_v3_severity", "published_date", "vendor").join(
        vulnerabilities.enriched_cves_table(t, ranked), ["period_end", "cve_id"])
    cves = list_per_period(top_cves, ["cve_id", "cvss_v3_score", "cvss_v3_severity", "published_date", "vendor", "is_kev",
                                      "is_ransomware", "kev_date_added", "epss_score", "epss_percentile", "cwe"], "cves")
    ranked = addresses.top_ips_table(t, 10)
    top_ips = ranked.select("period_end", "ip_address", "rank", "source").join(
        addresses.enriched_ips_table(t, ranked.drop("rank")), ["period_end", "ip_address"])
    ips = list_per_period(top_ips, ["ip_address", "is_new", "first_seen", "last_online", "status", "malware", "source", "country",
                                    "city", "lat", "lon", "asn", "ports", "known_cves", "has_exposure", "reputation",
                                    "blocklisted", "techniques"], "malicious_ips")
    top_urls = list_per_period(urls.url_items_table(t), ["url_full", "url_short", "threat_type", "sources"],
                                "malicious_urls")
    pool = t.merged_urls.groupBy("period_end").agg(F.count(F.lit(1)).alias("malicious_url_pool_total"))
    breaches = list_per_period(
        top_breaches_table(t).select("period_end", "rank", "name", "title", "pwn_count",
                                     severity_of(F.col("data_classes")).alias("severity")),
        ["name", "title", "pwn_count", "severity"], "breaches")
    groups = list_per_period(ransomware.group_activity_table(t),
                              ["group_key", "display_name", "posts", "weekly",
                               "victim_count_lifetime", "is_raas"], "ransomware_groups")
    fam = list_per_period(share_breakdown(t.merged_ips, "period_end", "malware"),
                           ["value", "count", "share"], "c2_malware_family_breakdown")
    asn = list_per_period(addresses.asn_share_table(t), ["value", "count", "share"], "c2_top_asn")
    threat = list_per_period(share_breakdown(t.merged_urls, "period_end", "threat"),
                              ["value", "count", "share"], "malicious_url_threat_type_breakdown")
    cross = addresses.cross_confirmed_ips_table(t).select(
        "period_end", F.struct("confirmed", "total").alias("c2_cross_confirmed"))
    run = run_states(t).select(
        period_end_of(F.col("run_date")).alias("period_end"), run_id_of(period_end_of(F.col("run_date"))).alias("run_id"),
        "status", "sources_status", "failed_sources", "seconds")
    doc = base
    for part in (run, cves, cwes, ips, top_urls, pool, breaches, groups, fam, asn, threat, cross):
        doc = doc.join(part, "period_end", "left")
    return doc.select(
        "period_end",
        F.struct(
            F.date_format(utc_date(F.col("period_start")), "yyyy-MM-dd'T'HH:mm:ss+00:00").alias("period_start"),
            F.date_format(utc_date(F.col("period_end")), "yyyy-MM-dd'T'HH:mm:ss+00:00").alias("period_end"),
            F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX").alias("generated_at"),
            "run_id", "status", "sources_status", "failed_sources", F.col("seconds").alias("duration_seconds"), "is_cold_start", "kpis", "cves", "malicious_ips", "malicious_urls",
            F.coalesce("malicious_url_pool_total", F.lit(0)).alias("malicious_url_pool_total"),
            "breaches", "ransomware_groups", "top_countries", "top_vendors",
            F.coalesce("_cwes", F.array()).alias("cwe_breakdown"),
            "c2_malware_family_breakdown", "c2_top_asn", "c2_cross_confirmed",
            "malicious_url_threat_type_breakdown",
            F.lit(SCHEMA_VERSION).alias("schema_version")).alias("document"))


def report_document(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per period: one nested report document (run metadata, KPIs, enriched top lists, breakdowns)
    and its JSON text. Each document is also written as a JSON file of its own period."""
    base = store or default_store(spark, root, "report_document")
    t = prepared_tables(spark, root, f"{base}/tables/{new_run_token()}")
    docs = published(report_document_table(t), root, "report_document", f"{base}/documents")
    write_report_documents(docs, f"{base}/reports", new_run_token())
    return docs.select("period_end", "document", F.to_json("document", {"ignoreNullFields": "false"}).alias("json"))


def write_report_documents(docs: DataFrame, path: str, run_token: str) -> None:
    """Append one JSON document per period under ``period=<yyyyMMdd>/execution=<token>``, nulls
    kept.  Earlier runs stay; readers take the latest execution of each period."""
    (docs.select(F.date_format(utc_date(F.col("period_end")), "yyyyMMdd").alias("period"),
                 F.lit(run_token).alias("execution"), "document.*")
     .write.mode("append").option("ignoreNullFields", "false")
     .partitionBy("period", "execution").json(path))


# --- history -----------------------------------------------------------------------------

HISTORY_KEYS = {"cves": "cve_id", "kev": "cve_id", "c2": "ip_address", "urls": "url"}
HISTORY_SOURCES = tuple(HISTORY_KEYS)


def history_tables(t: Tables) -> dict[str, DataFrame]:
    return {
        "cves": t.period_cves.select(*vulnerabilities.PERIOD_CVE_COLUMNS),
        "kev": t.period_kev.select(*vulnerabilities.PERIOD_KEV_COLUMNS),
        "c2": t.c2_snapshot_diff.select(*addresses.C2_DIFF_COLUMNS),
        "urls": t.url_snapshot_diff.select(*urls.URL_DIFF_COLUMNS),
    }


def run_id_of(period_end):
    """Run id of a period in the run log."""
    return F.concat(F.lit("run-"), F.date_format(utc_date(period_end), "yyyyMMdd"))


def write_history(df: DataFrame, path: str, source: str, run_token: str) -> None:
    """Store a pre-merge table under ``path/source=<source>/period=<yyyyMMdd>/run_id=<token>``.

    A period without rows creates no partition. The run counts once it is listed in
    ``path/stored_runs``, and then replaces what earlier runs stored of this source.
    """
    out = df.withColumn("period", F.date_format(utc_date(F.col("period_end")), "yyyyMMdd")).withColumn(
        "run_id", F.lit(run_token))
    (out.write.mode("append").partitionBy("period", "run_id")
     .parquet(f"{path.rstrip('/')}/source={source}"))
    (df.sparkSession.range(1).select(F.lit(source).alias("source"), F.lit(run_token).alias("run_id"))
     .write.mode("append").parquet(f"{path.rstrip('/')}/stored_runs"))


def stored_history(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """What the latest complete run stored of each source.

    Sources with nothing stored, or with files that can't be read, are left out: the next run
    starts cold there.
    """
    def read(folder: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{path.rstrip('/')}/{folder}")
        except UNREADABLE:
            return None

    runs, found = read("stored_runs"), {}
    for source in HISTORY_SOURCES if runs is not None else ():
        rows = read(f"source={source}")
        if rows is not None:
            latest = runs.where(F.col("source") == source).agg(F.max("run_id").alias("run_id"))
            found[source] = rows.join(F.broadcast(latest), "run_id", "left_semi")
    return found


def read_history_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored per (source, period_end), read back from the history folder."""
    out = spark.createDataFrame([], "source STRING, period_end TIMESTAMP, rows BIGINT")
    for source, rows in stored_history(spark, path).items():
        out = out.union(rows.groupBy(F.lit(source).alias("source"), "period_end").agg(F.count("*").alias("rows")))
    return out


def read_latest_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Keys of the latest stored snapshot of each source.

    A source without readable history gives no rows, so the next run starts cold there. Damage may
    show in the rows only, so the keys are copied first.
    """
    out = spark.createDataFrame([], "source STRING, period_end TIMESTAMP, key STRING")
    copies = f"{path.rstrip('/')}/latest/{new_run_token()}"
    for source, rows in stored_history(spark, path).items():
        last = rows.agg(F.max("period_end").alias("period_end"))
        keys = rows.join(F.broadcast(last), "period_end", "left_semi").select(
            F.lit(source).alias("source"), "period_end", F.col(HISTORY_KEYS[source]).alias("key"))
        try:
            keys.write.parquet(f"{copies}/{source}")
        except UNREADABLE:
            continue
        out = out.union(spark.read.schema(out.schema).parquet(f"{copies}/{source}"))
    return out


def latest_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the history of all runs and read back the latest snapshot of each source."""
    path = store or default_store(spark, root, "history")
    history_snapshots(spark, root, path)
    return read_latest_snapshots(spark, path)


def history_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store each run's pre-merge CVE, KEV, C2 and URL tables as history and return the
    rows stored per (source, period_end)."""
    path = store or default_store(spark, root, "history")
    t = Tables(spark, root)
    token = new_run_token()
    for source, df in history_tables(t).items():
        write_history(df, path, source, token)
    return read_history_counts(spark, path)
