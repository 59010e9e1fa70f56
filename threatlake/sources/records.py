"""Validated records of each landed feed.

Each reader returns a *checked* DataFrame: the typed analytic columns, ``reasons`` (the
broken rules, empty when valid) and ``item`` (the item as JSON text, for quarantine).
:func:`valid` and :func:`rejects` split it, so every landed item lands in exactly one
of the two outputs.  Rules are plain column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.ip import with_ip
from threatlake.functions.text import trim_ws
from threatlake.functions.times import parse_time
from threatlake.functions.urls import url_authority

CVE_ID = r"^CVE-[0-9]{4}-[0-9]{4,}$"
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
LANDING = ["fetch_id", "pos", "run_date"]


def _reasons(*rules: tuple[Column, str]) -> Column:
    """Array of the names of broken rules; a null rule result counts as broken."""
    return F.array_compact(F.array(*[F.when(F.coalesce(~ok, F.lit(True)), F.lit(name))
                                     for ok, name in rules]))


def _time_ok(parsed: Column, text: Column, nullable: bool) -> Column:
    if nullable:
        return text.isNull() | parsed.isNotNull()
    return parsed.isNotNull()


def valid(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that pass every rule, projected to the analytic columns."""
    return checked.filter(F.size("reasons") == 0).select(*columns)


def rejects(checked: DataFrame, source: str) -> DataFrame:
    """Rows that break at least one rule, as quarantine rows."""
    return (checked.filter(F.size("reasons") > 0)
            .select(F.lit(source).alias("source"), "fetch_id", "pos", "run_date",
                    "reasons", "item"))


# --- vulnerabilities -------------------------------------------------------------------

CVE_COLUMNS = LANDING + ["cve_id", "published_date", "last_modified_date", "cvss_v3_score",
                         "cvss_v3_severity", "description", "cwe_ids", "vendor", "references"]


def _products(matches: Column) -> Column:
    """Distinct (vendor, product) that the criteria of a record call vulnerable, without placeholders."""
    named = F.transform(F.filter(matches, lambda m: m["vulnerable"]), lambda m: F.struct(
        F.get(F.split(F.lower(m["criteria"]), ":"), 3).alias("vendor"), F.get(F.split(F.lower(m["criteria"]), ":"), 4).alias("product")))
    known = lambda part: F.coalesce(~part.isin("", "*", "-"), F.lit(False))
    return F.array_distinct(F.filter(named, lambda p: known(p["vendor"]) & known(p["product"])))


def check_cves(items: DataFrame) -> DataFrame:
    """Flatten vulnerability records and check the id, dates, score and severity."""
    cve = F.col("cve")
    v31 = cve["metrics"]["cvssMetricV31"]
    v30 = cve["metrics"]["cvssMetricV30"]
    metric = (F.when(F.coalesce(F.size(v31), F.lit(0)) > 0, F.get(v31, 0))
               .when(F.coalesce(F.size(v30), F.lit(0)) > 0, F.get(v30, 0)))
    english = F.filter(cve["descriptions"], lambda d: d["lang"] == "en")
    cwe = F.flatten(F.transform(
        F.coalesce(cve["weaknesses"], F.array()),
        lambda w: F.transform(
            F.filter(F.coalesce(w["description"], F.array()),
                     lambda d: (d["lang"] == "en") & (F.coalesce(d["value"], F.lit("")) != "")),
            lambda d: d["value"])))
    matches = F.flatten(F.transform(
        F.coalesce(cve["configurations"], F.array()),
        lambda c: F.flatten(F.transform(F.coalesce(c["nodes"], F.array()), lambda n: F.coalesce(n["cpeMatch"], F.array())))))
    criteria = F.transform(matches, lambda m: m["criteria"])
    vendors = F.filter(F.transform(criteria, lambda c: F.get(F.split(c, ":"), 3)),
                       lambda v: F.coalesce(v, F.lit("")) != "")
    refs = F.filter(F.transform(F.coalesce(cve["references"], F.array()), lambda r: r["url"]),
                    lambda u: F.coalesce(u, F.lit("")) != "")
    typed = items.select(
        *LANDING, "fetched_at",
        cve["id"].alias("cve_id"),
        parse_time(cve["published"]).alias("published_date"),
        parse_time(cve["lastModified"]).alias("last_modified_date"),
        metric["cvssData"]["baseScore"].alias("cvss_v3_score"),
        metric["cvssData"]["baseSeverity"].alias("cvss_v3_severity"),
        F.coalesce(F.get(english, 0)["value"], F.lit("")).alias("description"),
        F.coalesce(cwe, F.array().cast("array<string>")).alias("cwe_ids"),
        F.get(vendors, 0).alias("vendor"),
        F.coalesce(refs, F.array().cast("array<string>")).alias("references"),
        _products(matches).alias("products"),
        F.to_json(cve).alias("item"),
    )
    return typed.withColumn("reasons", _reasons(
        (F.col("cve_id").rlike(CVE_ID), "malformed cve id"),
        (F.col("published_date").isNotNull(), "invalid published date"),
        (F.col("last_modified_date").isNotNull(), "invalid last modified date"),
        (F.col("cvss_v3_score").isNull() | F.col("cvss_v3_score").between(0, 10),
         "score outside 0-10"),
        (F.col("cvss_v3_severity").isNull() | F.col("cvss_v3_severity").isin(*SEVERITIES),
         "unknown severity"),
    ))


KEV_COLUMNS = LANDING + ["cve_id", "vendor_project", "product", "vulnerability_name",
                         "date_added", "short_description", "required_action", "due_date",
                         "known_ransomware_campaign_use"]


def check_kev(items: DataFrame) -> DataFrame:
    """Type catalog entries (snake-case names) and check id, dates and ransomware use."""
    raw = ["cveID", "vendorProject", "product", "vulnerabilityName", "dateAdded",
           "shortDescription", "requiredAction", "dueDate", "knownRansomwareCampaignUse", "notes"]
    typed = items.select(
        *LANDING, "fetched_at",
        F.col("cveID").alias("cve_id"),
        F.col("vendorProject").alias("vendor_project"),
        F.col("product"),
        F.col("vulnerabilityName").alias("vulnerability_name"),
        parse_time(F.col("dateAdded")).alias("date_added"),
        F.col("shortDescription").alias("short_description"),
        F.col("requiredAction").alias("required_action"),
        parse_time(F.col("dueDate")).alias("due_date"),
        F.col("knownRansomwareCampaignUse").alias("known_ransomware_campaign_use"),
        F.to_json(F.struct(*raw)).alias("item"),
    )
    return typed.withColumn("reasons", _reasons(
        (F.col("cve_id").rlike(CVE_ID), "malformed cve id"),
        (F.col("date_added").isNotNull(), "invalid date added"),
        (F.col("due_date").isNotNull(), "invalid due date"),
        (F.col("known_ransomware_campaign_use").isin("Known", "Unknown"),
         "unknown ransomware use"),
    ))


# --- addresses and URLs ----------------------------------------------------------------

C2_COLUMNS = LANDING + ["ip_address", "port", "status", "malware", "first_seen", "last_online",
                        "country", "as_number", "as_name"]


def check_c2(items: DataFrame) -> DataFrame:
    """Check C2 snapshot rows: address (verbatim IPv4/IPv6), status and times."""
    raw = ["ip_address", "port", "status", "hostname", "as_number", "as_name", "country",
           "first_seen", "last_online", "malware"]
    typed = with_ip(items, "ip_address", "_addr_").select(
        *LANDING, "fetched_at", "ip_address", "port", "status", "malware",
        F.col("_addr_family").alias("_family"),
        parse_time(F.col("first_seen")).alias("first_seen"),
        parse_time(F.col("last_online")).alias("last_online"),
        "country", "as_number", "as_name",
        F.col("last_online").alias("_last_online_text"),
        F.to_json(F.struct(*raw)).alias("item"),
    )
    return typed.withColumn("reasons", _reasons(
        (F.col("_family").isNotNull(), "invalid ip address"),
        (F.col("status").isin("online", "offline"), "unknown status"),
        (F.col("first_seen").isNotNull(), "invalid first seen"),
        (_time_ok(F.col("last_online"), F.col("_last_online_text"), True), "invalid last online"),
    )).drop("_last_online_text", "_family")


URL_COLUMNS = LANDING + ["url_id", "url", "url_status", "date_added", "threat", "tags", "host",
                         "reporter"]


def check_urls(items: DataFrame, *kept: str) -> DataFrame:
    """Check URL snapshot rows; default tags to [] and a missing host to the URL authority.

    Columns named in ``kept`` stay as they are.
    """
    raw = ["id", "dateadded", "url", "url_status", "threat", "tags", "host", "reporter"]
    typed = items.select(
        *LANDING, "fetched_at",
        F.col("id").alias("url_id"), "url", "url_status",
        parse_time(F.col("dateadded")).alias("date_added"),
        "threat",
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        F.coalesce(F.col("host"), url_authority(F.col("url"))).alias("host"),
        "reporter",
        F.to_json(F.struct(*raw)).alias("item"), *kept,
    )
    return typed.withColumn("reasons", _reasons(
        (F.col("date_added").isNotNull(), "invalid date added"),
        (F.col("url_status").isin("online", "offline"), "unknown url status"),
    ))


PHISH_COLUMNS = LANDING + ["url"]


def phish_urls(items: DataFrame) -> DataFrame:
    """One trimmed URL per non-blank line; blank lines are dropped (they are not rejects)."""
    return (items.select(*LANDING, "fetched_at", trim_ws(F.col("line")).alias("url"))
            .filter(F.col("url") != ""))


IOC_COLUMNS = LANDING + ["ioc_id", "ioc_type", "ioc_value", "threat_type", "malware",
                         "malware_printable", "confidence_level", "first_seen", "last_seen",
                         "reporter", "tags"]


def check_iocs(items: DataFrame, *kept: str) -> DataFrame:
    """Type indicators with defaults ('' labels, 0 confidence, [] tags) and check times.

    Columns named in ``kept`` stay as they are.
    """
    raw = ["id", "ioc", "threat_type", "ioc_type", "malware", "malware_printable",
           "confidence_level", "first_seen_utc", "last_seen_utc", "reporter", "tags"]

    def label(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    typed = items.select(
        *LANDING, "fetched_at",
        label("id").alias("ioc_id"), label("ioc_type").alias("ioc_type"),
        F.col("ioc").alias("ioc_value"),
        label("threat_type").alias("threat_type"), label("malware").alias("malware"),
        label("malware_printable").alias("malware_printable"),
        F.coalesce(F.col("confidence_level"), F.lit(0).cast("long")).alias("confidence_level"),
        parse_time(F.col("first_seen_utc")).alias("first_seen"),
        parse_time(F.col("last_seen_utc")).alias("last_seen"),
        label("reporter").alias("reporter"),
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        F.col("last_seen_utc").alias("_last_seen_text"),
        F.to_json(F.struct(*raw)).alias("item"), *kept,
    )
    return typed.withColumn("reasons", _reasons(
        (F.col("first_seen").isNotNull(), "invalid first seen"),
        (_time_ok(F.col("last_seen"), F.col("_last_seen_text"), True), "invalid last seen"),
    )).drop("_last_seen_text")


# --- breaches and ransomware -----------------------------------------------------------

BREACH_COLUMNS = LANDING + ["name", "title", "domain", "breach_date", "added_date", "pwn_count",
                            "data_classes", "is_verified", "is_sensitive", "description"]


def check_breaches(items: DataFrame) -> DataFrame:
    """Type breach records with defaults and check both dates."""
    raw = ["Name", "Title", "Domain", "BreachDate", "AddedDate", "PwnCount", "DataClasses",
           "IsVerified", "IsFabricated", "IsSensitive", "Description"]
    typed = items.select(
        *LANDING, "fetched_at",
        F.col("Name").alias("name"),
        F.when(F.coalesce(F.col("Title"), F.lit("")) == "", F.col("Name"))
         .otherwise(F.col("Title")).alias("title"),
        F.coalesce(F.col("Domain"), F.lit("")).alias("domain"),
        parse_time(F.col("BreachDate")).alias("breach_date"),
        parse_time(F.col("AddedDate")).alias("added_date"),
        F.coalesce(F.col("PwnCount"), F.lit(0).cast("long")).alias("pwn_count"),
        F.coalesce(F.col("DataClasses"), F.array().cast("array<string>")).alias("data_classes"),
        F.coalesce(F.col("IsVerified"), F.lit(False)).alias("is_verified"),
        F.coalesce(F.col("IsSensitive"), F.lit(False)).alias("is_sensitive"),
        F.coalesce(F.col("Description"), F.lit("")).alias("description"),
        F.to_json(F.struct(*raw)).alias("item"),
    )
    return typed.withColumn("reasons", _reasons(
        (F.col("breach_date").isNotNull(), "invalid breach date"),
        (F.col("added_date").isNotNull(), "invalid added date"),
    ))


POST_COLUMNS = LANDING + ["group_name", "activity", "country", "discovered", "published"]
POST_ALLOWED_FIELDS = ("group_name", "activity", "country", "discovered", "published")


def check_posts(items: DataFrame) -> DataFrame:
    """Type leak-site posts from allow-listed fields only.

    Victim fields (post title, site, leak URL) are never selected, so they cannot reach
    any output, quarantine included.
    """
    allowed = items.select(*LANDING, "fetched_at", *POST_ALLOWED_FIELDS)
    typed = allowed.select(
        *LANDING, "fetched_at", "group_name",
        F.when(F.coalesce(F.col("activity"), F.lit("")).isin("", "Not Found"), F.lit("Unknown"))
         .otherwise(F.col("activity")).alias("activity"),
        "country",
        parse_time(F.col("discovered")).alias("discovered"),
        parse_time(F.col("published")).alias("published"),
        F.col("published").alias("_published_text"),
        F.to_json(F.struct(*POST_ALLOWED_FIELDS)).alias("item"),
    )
    return typed.withColumn("reasons", _reasons(
        (F.col("discovered").isNotNull(), "invalid discovered time"),
        (_time_ok(F.col("published"), F.col("_published_text"), True), "invalid published time"),
    )).drop("_published_text")


GROUP_COLUMNS = ["fetch_id", "pos", "name", "altname", "lineage", "description", "is_raas",
                 "victim_count_lifetime"]


def ransom_groups(items: DataFrame) -> DataFrame:
    """Group profiles: ``is_raas`` from ``type.raas`` (false when null), lifetime count
    defaulting to 0.  Leak-site locations are never selected."""
    return items.select(
        *LANDING, "fetched_at", "name", "altname", "lineage", "description",
        F.coalesce(F.col("type")["raas"], F.lit(False)).alias("is_raas"),
        F.coalesce(F.col("_victim_count"), F.lit(0).cast("long")).alias("victim_count_lifetime"),
    )
