"""Tables that jobs write, so that others can read them without running the job."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatlake.functions.times import utc_date
from threatlake.session import default_store


def new_run_token() -> str:
    """A fresh id for one execution of a writing job: start time in microseconds first, so later
    runs sort later, plus a random suffix so concurrent runs never share a folder."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def day_key(time: str) -> Column:
    """``yyyyMMdd`` of a time's UTC day, whatever the session's time zone."""
    return F.date_format(utc_date(F.col(time)), "yyyyMMdd")


def published(table: DataFrame, root: str, name: str, store: str | None = None, **parts: Column) -> DataFrame:
    """Write ``table`` under ``<store>/run_id=<token>``, partitioned by ``parts``, and return what was written.

    Each run writes a new folder; the latest run id is the current one. Without ``store`` the folder
    is the job's own under the shared checkpoint folder. Rows are dealt by partition before writing,
    which keeps files few; a large partition is split over several tasks.
    """
    folder = f"{(store or default_store(table.sparkSession, root, name)).rstrip('/')}/run_id={new_run_token()}"
    out = table
    if parts:
        out = table.withColumns(parts).hint("rebalance", *map(F.col, parts))
    out.write.partitionBy(*parts).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder).select(*table.columns)


def write_counted(table: DataFrame, path: str, day: Column, days: Iterable[dt.date]) -> dict[dt.date, int]:
    """Write ``table`` and return its rows per day of ``days``, counted while they are written.

    Days without rows are left out. ``days`` are run dates: one for each day that anything landed.
    """
    days, seen = sorted(days), Observation()
    counts = [F.count_if(day == F.lit(d)).alias(d.isoformat()) for d in days]
    table.observe(seen, F.count("*").alias("rows"), *counts).write.parquet(path)
    found = seen.get
    return {d: found[d.isoformat()] for d in days if found[d.isoformat()]}


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows stored under ``path``; none where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
