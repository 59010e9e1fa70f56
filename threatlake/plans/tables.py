"""The pipeline's named tables, built lazily from one landing folder.

:class:`Tables` holds one lazily built DataFrame per intermediate table (validated
records, per-period tables, snapshots, merges).  Query functions pick the table they
need; the weekly run reuses one instance so shared tables are planned (and, when
persisted, computed) once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.ip import with_ip
from threatlake.functions.text import name_key
from threatlake.functions.times import utc_date
from threatlake.operators.cidr import addresses_in_networks
from threatlake.operators.dedup import first_in_feed, greatest_then_first, last_in_feed
from threatlake.operators.merge import merge_ip_feeds, merge_url_feeds
from threatlake.operators.periods import assign_periods, in_window, period_end_of
from threatlake.operators.snapshots import diff_snapshots
from threatlake.plans.stores import write_counted
from threatlake.sources import records as rec
from threatlake.sources.blocklist import check_networks
from threatlake.sources.landing import Landing, empty_feed, once, with_run_date
from threatlake.sources import lookups as lk

ORDER = ["fetched_at", "fetch_id", "pos"]

#: The table of valid rows that stands for each landed feed once the feed is taken in.
FEED_TABLES = {
    "cve_feed": "cve_rows", "kev_feed": "kev_rows", "c2_feed": "c2_rows", "url_feed": "url_rows",
    "phish_feed": "phish_records", "ioc_feed": "ioc_records", "breach_feed": "breach_rows",
    "ransom_post_feed": "post_records", "ransom_group_feed": "group_records", "cidr_lines": "networks",
}
#: Feeds whose items count for the day they land.
DAILY_FEEDS = {"c2_feed", "url_feed", "phish_feed", "ioc_feed"}
#: Tables whose copies are collapsed, and the names of the same rows with copies.
WITH_COPIES = {"phish_records": "phish_rows", "ioc_records": "ioc_rows"}


def indicator_addresses(iocs: DataFrame) -> DataFrame:
    """The ``ip:port`` indicators with the text of their ``ip_address``, which may not be a valid one.

    ``[v6]:port`` gives the bracketed address; otherwise the text before the only ':'.
    Several colons without brackets drop the row.
    """
    v = F.col("ioc_value")
    bracket = r"^\[(.*)\]:[^:\]]*$"
    return iocs.filter(F.col("ioc_type") == "ip:port").withColumn(
        "ip_address",
        F.when(v.rlike(bracket), F.regexp_extract(v, bracket, 1))
         .when(F.size(F.split(v, ":")) == 2, F.substring_index(v, ":", 1))).where("ip_address is not null")


def with_valid_address(rows: DataFrame) -> DataFrame:
    """Rows whose ``ip_address`` is one. Reduce rows per address first: this parses every row."""
    return with_ip(rows, "ip_address", "_p_").filter(F.col("_p_family").isNotNull()).drop("_p_family", "_p_hi", "_p_lo")


class Tables:
    """Lazily built tables over the landed feeds under ``root``.

    With ``only``, per-period tables hold the periods of these run dates alone, and feeds whose items count
    for the day they land (:data:`DAILY_FEEDS`) are read for these days only. What compares a snapshot
    with the one before (``is_new``) then needs that day too.
    """

    def __init__(self, spark: SparkSession, root: str, only: set[dt.date] | None = None):
        self.spark = spark
        self.only = only
        self.stored_columns: set[str] | None = None
        self.count_stored = True
        self.land = Landing(spark, root)
        self.noted_arrivals: dict[str, list[tuple[dt.date, dt.datetime]]] = {}
        self.stored_counts: dict[str, dict[dt.date, int]] = {}

    def items(self, name: str) -> DataFrame:
        return self.land.items(name)

    def rows(self, name: str) -> DataFrame:
        """Landed rows with ``run_date``. Copies of an item are all there, for jobs that keep one row per key."""
        rows = with_run_date(self.land.raw(name))
        if self.only is None or name not in DAILY_FEEDS:
            return rows
        # The bounds on the landing time reach the scan.
        first, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in
                      (min(self.only), max(self.only) + dt.timedelta(days=1)))
        return rows.where((F.col("fetched_at") >= F.lit(first)) & (F.col("fetched_at") < F.lit(end))
                          & F.col("run_date").isin(*self.only))

    def store(self, names: list[str], folder: str) -> None:
        """Write the named tables under ``folder`` and use the stored copies from then on.

        Tables are written in the given order, so a later one is computed from the stored
        earlier ones.  This cuts the lineage of long plans (a lost executor recomputes from
        the stored table, not from the raw feeds) and lets several outputs share one
        computation.  ``folder`` must be new: nothing is overwritten.  ``stored_counts`` keeps each
        table's rows per run date, or per day of its ``period_end``, counted while writing. If ``stored_columns``
        is set, only columns of these names are written; the others read as null. Without ``count_stored`` nothing is counted.
        """
        for name in names:
            path, table = f"{folder.rstrip('/')}/{name}", getattr(self, name)
            day = utc_date(F.col("period_end")) if "period_end" in table.columns else F.col("run_date")
            self.stored_counts[name] = write_counted(
                table.select(*[c for c in table.columns if self.stored_columns is None or c in self.stored_columns]),
                path, day, self.known_days() if self.count_stored else ())
            self.__dict__[name] = self.spark.read.schema(table.schema).parquet(path)
            if name in WITH_COPIES:
                self.__dict__[WITH_COPIES[name]] = self.__dict__[name]
                self.stored_counts[WITH_COPIES[name]] = self.stored_counts[name]

    def take_in(self, feed: str, folder: str) -> None:
        """Read and check one landed table and store its valid rows.

        Later steps read the stored rows and the noted arrivals instead of the feed. Lookup answers
        are stored by service, so that each reader finds its own.
        """
        if feed in ("label_dims", "run_steps"):
            path = f"{folder.rstrip('/')}/{feed}"
            self.land.raw(feed).write.parquet(path)
            self.land.stand_ins[feed] = self.spark.read.schema(self.land.raw(feed).schema).parquet(path)
            return
        self.noted_arrivals[feed] = [tuple(r) for r in self.arrivals(feed).collect()]
        if feed == "lookups":
            path, answers = f"{folder.rstrip('/')}/{feed}", self.land.raw(feed)
            answers.write.partitionBy("service").parquet(path)
            self.land.stand_ins[feed] = self.spark.read.schema(answers.schema).parquet(path)
        else:
            self.store([FEED_TABLES[feed]], folder)

    def leave_out(self, feed: str) -> None:
        """Treat a landed table that can't be read or checked as one without rows."""
        self.land.stand_ins[feed] = empty_feed(self.spark, feed)
        self.noted_arrivals[feed] = []
        for name in [n for n, value in vars(type(self)).items() if isinstance(value, cached_property)]:
            if name not in self.stored_counts:  # built from the feed before it failed
                self.__dict__.pop(name, None)

    def known_days(self) -> set[dt.date]:
        return {day for arrivals in self.noted_arrivals.values() for day, _ in arrivals}

    def arrivals(self, name: str) -> DataFrame:
        """Run dates of a landed table (every landed row counts, valid or not) and when each one's last item landed."""
        if name in self.noted_arrivals:
            return self.spark.createDataFrame(self.noted_arrivals[name], "run_date date, landed_at timestamp")
        return self.rows(name).groupBy("run_date").agg(F.max("fetched_at").alias("landed_at"))

    def runs(self, name: str) -> DataFrame:
        """Run dates of a landed table."""
        days = self.arrivals(name).select("run_date")
        return days if self.only is None else days.where(F.col("run_date").isin(*self.only))

    # --- checked feeds -------------------------------------------------------------------

    @cached_property
    def cve_checked(self) -> DataFrame:
        return once(rec.check_cves(self.rows("cve_feed")), "reasons")

    @cached_property
    def kev_checked(self) -> DataFrame:
        return once(rec.check_kev(self.rows("kev_feed")), "reasons")

    @cached_property
    def c2_checked(self) -> DataFrame:
        return once(rec.check_c2(self.rows("c2_feed")), "reasons")

    @cached_property
    def url_checked(self) -> DataFrame:
        return once(rec.check_urls(self.rows("url_feed")), "reasons")

    @cached_property
    def ioc_checked(self) -> DataFrame:
        return once(rec.check_iocs(self.rows("ioc_feed")), "reasons")

    @cached_property
    def breach_checked(self) -> DataFrame:
        return once(rec.check_breaches(self.rows("breach_feed")), "reasons")

    @cached_property
    def post_checked(self) -> DataFrame:
        return once(rec.check_posts(self.rows("ransom_post_feed")), "reasons")

    @cached_property
    def network_checked(self) -> DataFrame:
        return once(check_networks(self.rows("cidr_lines")), "reasons")

    @cached_property
    def epss_checked(self) -> DataFrame:
        return once(lk.check_epss(self.rows("lookups")), "reasons")

    # --- validated rows (copies and feed-order columns kept) and records (copies collapsed) ---

    @cached_property
    def cve_rows(self) -> DataFrame:
        return rec.valid(rec.check_cves(self.rows("cve_feed")), rec.CVE_COLUMNS + ["fetched_at"])

    @cached_property
    def cve_records(self) -> DataFrame:
        return once(self.cve_rows)

    @cached_property
    def kev_rows(self) -> DataFrame:
        return rec.valid(rec.check_kev(self.rows("kev_feed")), rec.KEV_COLUMNS + ["fetched_at"])

    @cached_property
    def kev_records(self) -> DataFrame:
        return once(self.kev_rows)

    @cached_property
    def c2_rows(self) -> DataFrame:
        return rec.valid(rec.check_c2(self.rows("c2_feed")), rec.C2_COLUMNS + ["fetched_at"])

    @cached_property
    def url_rows(self) -> DataFrame:
        return rec.valid(rec.check_urls(self.rows("url_feed")), rec.URL_COLUMNS + ["fetched_at"])

    @cached_property
    def phish_rows(self) -> DataFrame:
        return rec.phish_urls(self.rows("phish_feed"))

    @cached_property
    def phish_records(self) -> DataFrame:
        return once(self.phish_rows)

    @cached_property
    def ioc_rows(self) -> DataFrame:
        return rec.valid(rec.check_iocs(self.rows("ioc_feed")), rec.IOC_COLUMNS + ["fetched_at"])

    @cached_property
    def ioc_records(self) -> DataFrame:
        return once(self.ioc_rows)

    @cached_property
    def breach_rows(self) -> DataFrame:
        return rec.valid(rec.check_breaches(self.rows("breach_feed")), rec.BREACH_COLUMNS + ["fetched_at"])

    @cached_property
    def post_records(self) -> DataFrame:
        return rec.valid(self.post_checked, rec.POST_COLUMNS + ["fetched_at"])

    @cached_property
    def group_records(self) -> DataFrame:
        return rec.ransom_groups(self.items("ransom_group_feed"))

    @cached_property
    def networks(self) -> DataFrame:
        """Valid blocklist networks with masked words for matching."""
        return self.network_checked.filter(F.size("reasons") == 0)

    # --- lookup answers, copies included -----------------------------------------------------

    @cached_property
    def geo(self) -> DataFrame:
        return lk.geo_answers(self.rows("lookups"))

    @cached_property
    def exposure(self) -> DataFrame:
        return lk.exposure_answers(self.rows("lookups"))

    @cached_property
    def reputation(self) -> DataFrame:
        return lk.reputation_answers(self.rows("lookups"))

    @cached_property
    def epss(self) -> DataFrame:
        return lk.epss_scores(self.rows("lookups"))

    @cached_property
    def exposure_any(self) -> DataFrame:
        """All exposure answers, detail-only ones included (``has_ip`` false)."""
        return lk.latest_answer_fields(self.rows("lookups"), "exposure")

    @cached_property
    def reputation_any(self) -> DataFrame:
        """All reputation answers, with missing or empty classifications."""
        return lk.latest_answer_fields(self.rows("lookups"), "reputation")

    @cached_property
    def breach_check(self) -> DataFrame:
        return lk.breach_checks(self.rows("lookups"))

    # --- per-period tables ---------------------------------------------------------------

    @cached_property
    def period_cves(self) -> DataFrame:
        """Per run R: CVEs published in R's period, latest version landed by R."""
        cand = assign_periods(self.cve_rows, "published_date", self.runs("cve_feed"), 7)
        return greatest_then_first(cand, ["period_end", "cve_id"], "last_modified_date")

    @cached_property
    def period_kev(self) -> DataFrame:
        """Per run R: first catalog listing per CVE (over the catalog landed by R), dated in
        R's period.  First-in-feed over a prefix of the feed is the global first whenever
        it landed by R, so one global dedup serves every run."""
        first = first_in_feed(self.kev_rows, ["cve_id"])
        return assign_periods(first, "date_added", self.runs("kev_feed"), 7)

    @cached_property
    def period_breaches(self) -> DataFrame:
        """Per run R: first listing per breach name landed by R, added in R's period."""
        first = first_in_feed(self.breach_rows, ["name"])
        return assign_periods(first, "added_date", self.runs("breach_feed"), 7)

    @cached_property
    def period_posts(self) -> DataFrame:
        """Per run R: posts landed by R discovered in the 42 days up to R (``recent``);
        ``in_period`` marks those in R's 7-day period."""
        cand = assign_periods(self.post_records, "discovered", self.runs("ransom_post_feed"), 42)
        return cand.select(
            "period_end", "fetch_id", "pos", "fetched_at", "run_date", "group_name",
            name_key(F.col("group_name")).alias("group_key"), "activity", "country",
            "discovered", in_window(F.col("discovered"), F.col("period_end"), 7).alias("in_period"),
            F.lit(True).alias("recent"))

    # --- snapshots and merges ------------------------------------------------------------

    @cached_property
    def c2_snapshot_diff(self) -> DataFrame:
        snap = first_in_feed(self.c2_rows, ["run_date", "ip_address"])
        return diff_snapshots(snap, "ip_address", dates=self.c2_rows).withColumn(
            "period_end", period_end_of(F.col("run_date")))

    @cached_property
    def url_snapshot_diff(self) -> DataFrame:
        snap = first_in_feed(self.url_rows, ["run_date", "url"])
        return diff_snapshots(snap, "url", dates=self.url_rows).withColumn(
            "period_end", period_end_of(F.col("run_date")))

    @cached_property
    def latest_ioc_per_ip(self) -> DataFrame:
        """Per indicator run: the most recently first-seen ``ip:port`` indicator per address.

        The one hot shared address is reduced inside each task before the shuffle.
        """
        ips = indicator_addresses(self.ioc_rows).withColumn(
            "port", F.substring_index("ioc_value", ":", -1).try_cast("bigint"))
        best = with_valid_address(greatest_then_first(ips, ["run_date", "ip_address"], "first_seen"))
        return best.select(period_end_of(F.col("run_date")).alias("period_end"), "run_date",
                           "ip_address", "port", "ioc_value", "malware_printable",
                           "first_seen", "last_seen")

    @cached_property
    def merged_ips(self) -> DataFrame:
        return merge_ip_feeds(self.c2_snapshot_diff, self.latest_ioc_per_ip).withColumn(
            "run_date", utc_date(F.col("period_end")))

    @cached_property
    def merged_urls(self) -> DataFrame:
        phish = self.phish_rows.withColumn("period_end", period_end_of(F.col("run_date")))
        return merge_url_feeds(self.url_snapshot_diff, phish).withColumn(
            "run_date", utc_date(F.col("period_end")))

    @cached_property
    def blocklisted_ips(self) -> DataFrame:
        """Per run: merged addresses inside a blocklisted network. Each address is matched once for all its runs."""
        addrs = self.merged_ips.groupBy("ip_address").agg(F.sort_array(F.collect_set("period_end")).alias("_periods"))
        return addresses_in_networks(addrs, "ip_address", self.networks).select(
            F.explode("_periods").alias("period_end"), "ip_address")

    @cached_property
    def group_profiles(self) -> DataFrame:
        """Last profile per trimmed lower-cased group name (fixed-size reference table)."""
        keyed = self.group_records.withColumn("group_key", name_key(F.col("name")))
        return last_in_feed(keyed, ["group_key"]).select(
            "group_key", "victim_count_lifetime", "is_raas")

    @cached_property
    def all_run_dates(self) -> DataFrame:
        """Every run date of any landed feed."""
        return reduce(DataFrame.union, map(self.runs, FEED_TABLES | {"lookups": ""})).distinct()


#: Tables that several outputs of one run read.
SHARED_TABLES = ["period_cves", "period_kev", "period_breaches", "period_posts", "c2_snapshot_diff", "url_snapshot_diff",
                 "latest_ioc_per_ip", "merged_ips", "merged_urls", "blocklisted_ips"]


def prepared_tables(spark: SparkSession, root: str, folder: str, feeds: Iterable[str] = (*FEED_TABLES, "lookups"),
                    names: Iterable[str] = SHARED_TABLES, columns: set[str] | None = None) -> Tables:
    """Tables over ``root`` whose feeds were read and checked once, with the named tables stored under ``folder``.

    For jobs that need the same tables several times. ``folder`` must be new. A job that needs few columns
    names them all in ``columns``, keys included; the others are not stored and read as null.
    """
    t = Tables(spark, root)
    t.stored_columns, t.count_stored = columns, False
    for feed in feeds:
        t.take_in(feed, folder)
    t.store(list(names), folder)
    return t
