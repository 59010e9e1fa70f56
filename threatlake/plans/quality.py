"""Data-quality jobs: quarantine of rejected items, table contracts, rows kept per source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlake.functions.times import utc_date
from threatlake.plans.stores import published
from threatlake.plans.tables import Tables
from threatlake.sources import records as rec
from threatlake.sources.landing import once

QUARANTINE_COLUMNS = ["source", "fetch_id", "pos", "reasons", "item"]


#: Feeds whose items may be rejected, and the tables that say why.
CHECKED_TABLES = {
    "cve_feed": "cve_checked", "kev_feed": "kev_checked", "c2_feed": "c2_checked", "url_feed": "url_checked",
    "ioc_feed": "ioc_checked", "breach_feed": "breach_checked", "ransom_post_feed": "post_checked",
    "cidr_lines": "network_checked", "lookups": "epss_checked",
}


def rejects_of(t: Tables, feed: str) -> DataFrame:
    """Rejected items of one feed."""
    return rec.rejects(getattr(t, CHECKED_TABLES[feed]), feed)


def quarantine_table(t: Tables) -> DataFrame:
    """Every rejected landed item of every reader, with its source table and reasons.

    Leak-site posts are checked from allow-listed fields only, so their items never hold
    victim fields.
    """
    return reduce(DataFrame.unionByName, [rejects_of(t, feed) for feed in CHECKED_TABLES])


def quarantine(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every invalid landed item from all feeds with its source and reasons; written by source and run date."""
    return published(quarantine_table(Tables(spark, root)), root, "quarantine", store,
                     of_source=F.col("source"), of_run=F.date_format("run_date", "yyyyMMdd")).select(*QUARANTINE_COLUMNS)


def write_quarantine(rejects: DataFrame, path: str, run_token: str) -> None:
    """Append rejects as JSON under ``source=/run_date=/run_id=<token>``.  Earlier runs stay;
    a reader keeps the latest run id per (source, run_date)."""
    (rejects.withColumn("run_id", F.lit(run_token)).write.mode("append")
     .partitionBy("source", "run_date", "run_id").json(path))


def source_counts_table(t: Tables) -> DataFrame:
    """Rows kept per source and run date after each source's own validation and dedup."""
    def per_run(df: DataFrame, source: str, date_col: str = "period_end") -> DataFrame:
        d = utc_date(F.col(date_col)) if date_col == "period_end" else F.col(date_col)
        return df.groupBy(d.alias("run_date")).agg(F.count(F.lit(1)).alias("rows")).select(
            "run_date", F.lit(source).alias("source"), "rows")

    counts = [
        per_run(t.period_cves, "cves"), per_run(t.period_kev, "kev"),
        per_run(t.c2_snapshot_diff, "c2"), per_run(t.url_snapshot_diff, "urls"),
        per_run(t.phish_records, "phish", "run_date"), per_run(t.ioc_records, "iocs", "run_date"),
        per_run(t.period_breaches, "breaches"), per_run(t.period_posts, "ransom_posts"),
        per_run(t.blocklisted_ips, "blocklist"),
    ]
    per_source = counts[0]
    for c in counts[1:]:
        per_source = per_source.unionByName(c)
    sources = ["cves", "kev", "c2", "urls", "phish", "iocs", "breaches", "ransom_posts",
               "ransom_groups", "blocklist"]
    grid = t.runs("cve_feed").select(
        "run_date", F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))
    groups = t.group_records.groupBy(F.lit("ransom_groups").alias("source")).agg(
        F.count(F.lit(1)).alias("_groups"))
    out = (grid.join(per_source, ["run_date", "source"], "left")
           .join(F.broadcast(groups), "source", "left"))
    return out.select("run_date", "source",
                      F.coalesce(F.col("rows"), F.col("_groups"), F.lit(0).cast("long")).alias("rows"))


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept per source and run date."""
    return source_counts_table(Tables(spark, root))


# Table contracts: unique key, required columns with types, nullable columns, and value
# rules (pattern, range, vocabulary).
CONTRACTS = {
    "cves": {
        "key": ["period_end", "cve_id"],
        "types": {"cve_id": "string", "published_date": "timestamp", "cvss_v3_score": "double",
                  "cvss_v3_severity": "string", "vendor": "string"},
        "required": ["cve_id", "published_date"],
        "pattern": {"cve_id": r"^CVE-\d{4}-\d{4,}$"},
        "range": {"cvss_v3_score": (0.0, 10.0)},
        "vocabulary": {"cvss_v3_severity": ["CRITICAL", "HIGH", "MEDIUM", "LOW"]},
    },
    "kev": {
        "key": ["period_end", "cve_id"],
        "types": {"cve_id": "string", "date_added": "timestamp", "due_date": "timestamp",
                  "known_ransomware_campaign_use": "string"},
        "required": ["cve_id", "date_added", "due_date", "known_ransomware_campaign_use"],
        "pattern": {"cve_id": r"^CVE-\d{4}-\d{4,}$"},
        "range": {},
        "vocabulary": {"known_ransomware_campaign_use": ["Known", "Unknown"]},
    },
    "c2": {
        "key": ["period_end", "ip_address"],
        "types": {"ip_address": "string", "status": "string", "first_seen": "timestamp",
                  "is_new": "boolean"},
        "required": ["ip_address", "status", "first_seen"],
        "pattern": {}, "range": {},
        "vocabulary": {"status": ["online", "offline"]},
    },
    "urls": {
        "key": ["period_end", "url"],
        "types": {"url": "string", "url_status": "string", "date_added": "timestamp",
                  "is_new": "boolean"},
        "required": ["url", "url_status", "date_added"],
        "pattern": {}, "range": {},
        "vocabulary": {"url_status": ["online", "offline"]},
    },
    "merged_ips": {
        "key": ["period_end", "ip_address"],
        "types": {"ip_address": "string", "status": "string", "first_seen": "timestamp",
                  "is_new": "boolean", "source": "string"},
        "required": ["ip_address", "status", "first_seen", "source"],
        "pattern": {"source": r"^(threatfox|feodo(\+threatfox)?)$"}, "range": {},
        "vocabulary": {"status": ["online", "offline"]},
    },
}

VIOLATION_SCHEMA = T.StructType([
    T.StructField("contract", T.StringType()), T.StructField("column", T.StringType()),
    T.StructField("check", T.StringType()), T.StructField("failures", T.LongType()),
])


def check_contract(df: DataFrame, name: str, contract: dict) -> DataFrame:
    """All failures of one table against its contract, as (contract, column, check,
    failures) rows.  Schema checks read only metadata; value checks share one
    aggregation pass; key uniqueness is one grouped count."""
    spark = df.sparkSession
    schema = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    meta = []
    for col, typ in contract["types"].items():
        if col not in schema:
            meta.append((name, col, "missing column", 1))
        elif schema[col] != typ:
            meta.append((name, col, f"type {schema[col]} is not {typ}", 1))
    def present(c: str) -> bool:
        return c in schema and schema[c] == contract["types"].get(c, schema[c])
    checks = []
    for c in contract["required"]:
        if present(c):
            checks.append((c, "not null", F.col(c).isNull()))
    for c, pat in contract["pattern"].items():
        if present(c):
            checks.append((c, "pattern", F.col(c).isNotNull() & ~F.col(c).rlike(pat)))
    for c, (lo, hi) in contract["range"].items():
        if present(c):
            checks.append((c, f"range {lo}-{hi}", F.col(c).isNotNull() & ~F.col(c).between(lo, hi)))
    for c, vocab in contract["vocabulary"].items():
        if present(c):
            checks.append((c, "vocabulary", F.col(c).isNotNull() & ~F.col(c).isin(*vocab)))
    out = spark.createDataFrame(meta, VIOLATION_SCHEMA)
    if checks:
        counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("contract"), F.lit(c).alias("column"),
                     F.lit(chk).alias("check"), F.col(f"c{i}").alias("failures"))
            for i, (c, chk, _) in enumerate(checks)])).alias("v")).select("v.*")
        out = out.unionByName(stacked)
    key = contract["key"]
    if all(k in schema for k in key):
        dupes = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                 .agg(F.count(F.lit(1)).alias("failures"))
                 .select(F.lit(name).alias("contract"), F.lit(",".join(key)).alias("column"),
                         F.lit("unique key").alias("check"), "failures"))
        out = out.unionByName(dupes)
    return out.filter(F.col("failures") > 0)


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Check the analytic tables against their contracts and report every failure."""
    t = Tables(spark, root)
    tables = {"cves": t.period_cves, "kev": t.period_kev, "c2": t.c2_snapshot_diff,
              "urls": t.url_snapshot_diff, "merged_ips": t.merged_ips}
    out = None
    for name, df in tables.items():
        v = check_contract(df, name, CONTRACTS[name])
        out = v if out is None else out.unionByName(v)
    return out


def volume_anomalies(spark: SparkSession, root: str, earlier: int = 7) -> DataFrame:
    """Per run date and feed: valid items against the mean of up to ``earlier`` runs before, flagged if half as many
    or half as many again, or none at all."""
    t = Tables(spark, root)
    tables = {"cve_feed": t.cve_rows, "kev_feed": t.kev_rows, "c2_feed": t.c2_rows, "url_feed": t.url_rows, "phish_feed": t.phish_rows,
              "ioc_feed": t.ioc_rows, "breach_feed": t.breach_rows, "ransom_post_feed": t.post_records}
    counts = reduce(DataFrame.union, [
        once(rows.select("fetch_id", "pos", "run_date")).groupBy("run_date", F.lit(feed).alias("source")).agg(F.count("*").alias("items"))
        for feed, rows in tables.items()])
    runs = reduce(DataFrame.union, map(t.runs, tables)).distinct().select(
        "run_date", F.explode(F.array(*map(F.lit, tables))).alias("source"))
    before = Window.partitionBy("source").orderBy("run_date").rowsBetween(-earlier, -1)
    items, total, n = F.col("items"), F.sum("items").over(before), F.count("items").over(before)
    compared = runs.join(counts, ["run_date", "source"], "left").na.fill(0, ["items"]).select(
        "run_date", "source", "items", total.alias("total"), n.alias("n"), (total / n).alias("expected"))
    # Whole numbers decide, so that exactly half is never an anomaly.
    double = 2 * items * F.col("n")
    return compared.select(
        "run_date", "source", "items", "expected",
        F.when(F.col("total") > 0, (items - F.col("expected")) / F.col("expected") * 100).alias("change_pct"),
        F.when(F.col("total") > 0, F.when(items == 0, "empty").when(double < F.col("total"), "drop")
               .when(double > 3 * F.col("total"), "spike")).alias("anomaly"))
