"""Access to landed feed tables.

Every landed table carries ``fetch_id`` (one landed file), ``fetched_at`` (when it landed)
and ``pos`` (position in the file).  A file may land twice; rows equal in
``(fetch_id, pos)`` are then copies of one item and count once.  Feed order is
``(fetched_at, fetch_id, pos)`` and the run date of a row is the UTC date of ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.times import utc_date

LANDING_COLUMNS = "fetch_id bigint, fetched_at timestamp, pos bigint, "

#: Columns of each table as feeds land them, for feeds that did not land.
FEED_SCHEMAS = {
    "cve_feed": (
        "cve struct<id:string,published:string,lastModified:string,"
        "descriptions:array<struct<lang:string,value:string>>,"
        "metrics:struct<cvssMetricV31:array<struct<cvssData:struct<baseScore:double,"
        "baseSeverity:string>>>,cvssMetricV30:array<struct<cvssData:struct<baseScore:double,"
        "baseSeverity:string>>>>,"
        "weaknesses:array<struct<description:array<struct<lang:string,value:string>>>>,"
        "references:array<struct<url:string>>,"
        "configurations:array<struct<nodes:array<struct<cpeMatch:array<struct<criteria:string,"
        "vulnerable:boolean>>>>>>>"),
    "kev_feed": (
        "cveID string, vendorProject string, product string, vulnerabilityName string, "
        "dateAdded string, shortDescription string, requiredAction string, dueDate "
        "string, knownRansomwareCampaignUse string, notes string"),
    "c2_feed": (
        "ip_address string, port bigint, status string, hostname string, as_number "
        "bigint, as_name string, country string, first_seen string, last_online string,"
        " malware string"),
    "url_feed": (
        "id string, dateadded string, url string, url_status string, threat string, "
        "tags array<string>, host string, reporter string"),
    "phish_feed": "line string",
    "ioc_feed": (
        "id string, ioc string, threat_type string, ioc_type string, malware string, "
        "malware_printable string, confidence_level bigint, first_seen_utc string, "
        "last_seen_utc string, reporter string, tags array<string>"),
    "breach_feed": (
        "Name string, Title string, Domain string, BreachDate string, AddedDate string,"
        " PwnCount bigint, DataClasses array<string>, IsVerified boolean, IsFabricated "
        "boolean, IsSensitive boolean, Description string"),
    "ransom_post_feed": (
        "group_name string, activity string, country string, discovered string, "
        "published string, post_title string, website string, post_url string"),
    "ransom_group_feed": (
        "name string, altname string, lineage string, description string, type "
        "struct<raas:boolean>, _victim_count bigint, locations "
        "array<struct<fqdn:string,available:boolean>>"),
    "cidr_lines": "line string",
    "lookups": "service string, target string, body string",
    "run_steps": "step string, target string, outcome string, seconds double",
    "label_dims": (
        "kind string, code string, label string, members array<string>"),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_run_date(df: DataFrame) -> DataFrame:
    """Landed rows, copies included, with ``run_date``."""
    return df.withColumn("run_date", utc_date(F.col("fetched_at")))


def once(df: DataFrame, *same: str) -> DataFrame:
    """One row per landed item: copies of ``(fetch_id, pos)`` collapse.

    Collapse last, so that the shuffle carries only the rows and columns that a job needs. Columns
    named in ``same`` are equal in all copies anyway; later filters on them still act before it.
    """
    return df.dropDuplicates(["fetch_id", "pos", *same])


def landed(df: DataFrame, *same: str) -> DataFrame:
    """One row per landed item, with ``run_date``."""
    return with_run_date(once(df, *same))


def empty_feed(spark: SparkSession, name: str) -> DataFrame:
    """A landed table without rows."""
    columns = FEED_SCHEMAS[name] if name == "label_dims" else LANDING_COLUMNS + FEED_SCHEMAS[name]
    return spark.createDataFrame([], columns)


def stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of a landed table as a stream, several at a time."""
    # A one-character class turns the file name into a glob, which the file source accepts.
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(LANDING_COLUMNS + FEED_SCHEMAS[name]).option("maxFilesPerTrigger", 16).parquet(path)


class Landing:
    """Lazily read landed tables under one root folder.

    ``stand_ins`` replaces tables by name: with a copy that reads faster, or, where a source failed,
    with an empty one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.stand_ins: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return self.stand_ins[name] if name in self.stand_ins else read_table(self.spark, self.root, name)

    def items(self, name: str) -> DataFrame:
        """Landed items of a table, copies collapsed, with ``run_date``."""
        return landed(self.raw(name), *(["service"] if name == "lookups" else []))
