"""Display labels from the static dimension table (``kind, code, label, members``).

The dimension is a fixed-size reference table (country names, weakness names, malware
families and aliases), so its joins are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.functions.text import name_key


def _kind(dims: DataFrame, kind: str) -> DataFrame:
    # One row per code: copies of (kind, code) are identical.
    return dims.filter(F.col("kind") == kind).dropDuplicates(["code"])


def country_names(df: DataFrame, code: str, dims: DataFrame, out: str) -> DataFrame:
    """Name of the upper-cased country code, else the code itself; 'Unknown' for ''."""
    names = _kind(dims, "country").select(F.col("code").alias("_cc"), F.col("label").alias("_cn"))
    j = df.join(F.broadcast(names), F.upper(F.col(code)) == F.col("_cc"), "left")
    return j.withColumn(out, F.when(F.col(code) == "", F.lit("Unknown"))
                        .otherwise(F.coalesce(F.col("_cn"), F.col(code)))).drop("_cc", "_cn")


def cwe_names(df: DataFrame, code: str, dims: DataFrame, out: str) -> DataFrame:
    """Name of the weakness id (exact), else the id itself; 'Unclassified' for ''."""
    names = _kind(dims, "cwe").select(F.col("code").alias("_wc"), F.col("label").alias("_wn"))
    j = df.join(F.broadcast(names), F.col(code) == F.col("_wc"), "left")
    return j.withColumn(out, F.when(F.col(code) == "", F.lit("Unclassified"))
                        .otherwise(F.coalesce(F.col("_wn"), F.col(code)))).drop("_wc", "_wn")


def techniques(df: DataFrame, malware: Column, dims: DataFrame, out: str) -> DataFrame:
    """Attack technique ids of a malware family: name trimmed and lower-cased, an alias
    resolved to its family, then the family's members; [] when unknown."""
    aliases = _kind(dims, "family_alias").select(F.col("code").alias("_alias"),
                                                 F.col("label").alias("_family"))
    families = _kind(dims, "family").select(F.col("code").alias("_fcode"),
                                            F.col("members").alias("_members"))
    keyed = df.withColumn("_mkey", name_key(malware))
    j = keyed.join(F.broadcast(aliases), F.col("_mkey") == F.col("_alias"), "left")
    j = j.withColumn("_fkey", F.coalesce(F.col("_family"), F.col("_mkey")))
    j = j.join(F.broadcast(families), F.col("_fkey") == F.col("_fcode"), "left")
    return (j.withColumn(out, F.coalesce(F.col("_members"), F.array().cast("array<string>")))
            .drop("_mkey", "_alias", "_family", "_fkey", "_fcode", "_members"))
