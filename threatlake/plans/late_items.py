"""Weekly history that is mended when items land late.

An item may belong to a period that was reported weeks ago. The history keeps, for each period, the rows
that every run added or changed; the latest row per key is the period's current state. A run looks only
at what landed since the last one, and writes only to the periods that it changes.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.functions.text import name_key
from threatlake.functions.times import utc_date
from threatlake.operators.dedup import first_in_feed, keep_first
from threatlake.operators.periods import assign_periods, in_window
from threatlake.plans.breaches import PERIOD_BREACH_COLUMNS
from threatlake.plans.ransomware import PERIOD_POST_COLUMNS
from threatlake.plans.stores import day_key, read_stored
from threatlake.plans.tables import Tables
from threatlake.plans.vulnerabilities import PERIOD_CVE_COLUMNS, PERIOD_KEV_COLUMNS
from threatlake.session import default_store


class History(NamedTuple):
    """How one source's period table is built: its feed, key, columns, and the time that decides the period.

    Of several rows with one key the greatest ``version`` counts, then the first in the feed.
    """
    feed: str
    keys: list[str]
    columns: list[str]
    time: str
    version: str | None = None


SOURCES = {
    "cves": History("cve_feed", ["cve_id"], PERIOD_CVE_COLUMNS, "published_date", "last_modified_date"),
    "kev": History("kev_feed", ["cve_id"], PERIOD_KEV_COLUMNS, "date_added"),
    "breaches": History("breach_feed", ["name"], PERIOD_BREACH_COLUMNS, "added_date"),
    "posts": History("ransom_post_feed", ["fetch_id", "pos"], PERIOD_POST_COLUMNS, "discovered"),
}
REPAIRS = "source string, run_date date, period_end timestamp, added long, changed long"


def period_rows(t: Tables, source: str) -> DataFrame:
    """Rows of a source for every period they belong to, also those that landed after it.

    ``seen`` is the first run that sees the row in its period.
    """
    history = SOURCES[source]
    rows = {"cves": lambda: t.cve_rows, "kev": lambda: first_in_feed(t.kev_rows, ["cve_id"]),
            "breaches": lambda: first_in_feed(t.breach_rows, ["name"]), "posts": lambda: t.post_records}[source]()
    found = assign_periods(rows, history.time, t.runs(history.feed), 7, landed_by=None).withColumn(
        "seen", F.greatest("run_date", utc_date(F.col("period_end"))))
    if source == "posts":
        found = found.withColumns({"group_key": name_key(F.col("group_name")), "recent": F.lit(True),
                                   "in_period": in_window(F.col("discovered"), F.col("period_end"), 7)})
    return found


def changes(rows: DataFrame, history: History) -> DataFrame:
    """The rows that each run (``seen``) adds to a period or changes there, with ``is_added``."""
    keys = ["period_end", *history.keys]
    version = F.col(history.version) if history.version else F.lit(0)
    best = keep_first(rows, [*keys, "seen"], [version.desc(), F.col("fetched_at"), F.col("fetch_id"), F.col("pos")])
    values = F.struct(*[c for c in history.columns if c not in keys])
    # The greatest of these is the best row: a tie goes to the first in the feed.
    ranked = F.struct(version.alias("version"), (-F.unix_micros("fetched_at")).alias("landed"),
                      (-F.col("fetch_id")).alias("fetch"), (-F.col("pos")).alias("place"), values.alias("values"))
    by_run = Window.partitionBy(*keys).orderBy("seen")
    so_far = F.max(ranked).over(by_run.rowsBetween(Window.unboundedPreceding, 0))
    return (best.withColumn("now", so_far["values"]).withColumn("before", F.lag("now").over(by_run))
            .withColumn("is_added", F.row_number().over(by_run) == 1)
            .where(F.col("is_added") | ~F.col("now").eqNullSafe(F.col("before")))
            .select("seen", "is_added", *keys, *[F.col("now")[c].alias(c) for c in history.columns if c not in keys]))


def mend_history(t: Tables, source: str, base: str) -> None:
    """Bring the stored history of a source up to its latest run; without new runs nothing is written."""
    history = SOURCES[source]
    done = read_stored(t.spark, f"{base}/runs", "source string, run_date date").where(F.col("source") == source)
    new = t.runs(history.feed).join(done, "run_date", "left_anti")
    dates = [r["run_date"] for r in new.collect()]  # one for each day that the feed landed
    if not dates:
        return
    rows, keys = period_rows(t, source), ["period_end", *history.keys]
    touched = rows.where(F.col("seen") >= F.lit(min(dates))).select(*keys).distinct()
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(touched[k]) for k in keys])
    found = changes(rows.join(touched, same, "left_semi"), history).where(F.col("seen") >= F.lit(min(dates)))
    (found.withColumn("period", day_key("period_end")).hint("rebalance", "period")
     .write.mode("append").partitionBy("period").parquet(f"{base}/history/{source}"))
    stored = t.spark.read.parquet(f"{base}/history/{source}").where(F.col("seen") >= F.lit(min(dates)))
    (stored.dropDuplicates([*keys, "seen"]).groupBy(F.lit(source).alias("source"), F.col("seen").alias("run_date"), "period_end")
     .agg(F.count_if("is_added").alias("added"), F.count_if(~F.col("is_added")).alias("changed"))
     .write.mode("append").parquet(f"{base}/repairs"))
    # Last, so that a run that stops halfway is done again; readers count its rows once.
    new.select(F.lit(source).alias("source"), "run_date").write.mode("append").parquet(f"{base}/runs")


def mended_history(spark: SparkSession, base: str, source: str) -> DataFrame:
    """The current state of every period of a source."""
    history = SOURCES[source]
    return keep_first(spark.read.parquet(f"{base}/history/{source}"), ["period_end", *history.keys],
                      [F.col("seen").desc()]).select(*history.columns)


def late_repair(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Mend the stored history of all sources and report what each run changed in earlier periods.

    ``added`` and ``changed`` count keys, ``rows`` those of the period after the run. Items never leave a
    period, so ``removed`` is 0. ``store`` (by default a folder under the shared checkpoint folder) keeps
    the history, so calling this again only looks at what landed since.
    """
    base, t = store or default_store(spark, root, "late_repair"), Tables(spark, root)
    for source in SOURCES:
        mend_history(t, source, base)
    by_run = Window.partitionBy("source", "period_end").orderBy("run_date")
    repairs = read_stored(spark, f"{base}/repairs", REPAIRS).dropDuplicates(["source", "run_date", "period_end"])
    return repairs.withColumn("rows", F.sum("added").over(by_run)).where(
        F.col("run_date") > utc_date(F.col("period_end"))).select(
        "source", "run_date", "period_end", "added", F.lit(0).cast("long").alias("removed"), "changed", "rows")
