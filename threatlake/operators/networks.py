"""The fewest networks that cover a set of addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Address bits that one pass joins. A block then has at most 65,536 parts, which one task can order.
STEP_BITS = 16


def _joined_parts(parts: DataFrame, by: list[str], zeros: int) -> DataFrame:
    """Join networks that leave ``zeros`` bits free, within blocks that leave 16 more free.

    Neighbours form stretches. Of a stretch, the networks of each size that lie inside it while their
    doubles don't are its first if that is an odd one, and its last if that is an even one.
    """
    word, shift = ("lo", zeros) if zeros < 64 else ("hi", zeros - 64)
    above = shift + STEP_BITS
    place = F.shiftrightunsigned(word, shift).bitwiseAND(F.lit(2 ** STEP_BITS - 1))
    block = F.lit(0).cast("long") if above == 64 else F.shiftleft(F.shiftright(word, above), above)
    placed = parts.withColumn("place", place).withColumn(word, block)
    keys = [*by, "family", "hi", "lo"]
    stretches = (placed.withColumn("stretch", F.col("place") - F.row_number().over(Window.partitionBy(*keys).orderBy("place")))
                 .groupBy(*keys, "stretch").agg(F.min("place").alias("from"), F.max("place").alias("to")))
    doubled = stretches.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(STEP_BITS)))).select(
        *keys, "bits", F.ceil(F.col("from") / F.pow(F.lit(2), "bits")).alias("first"),
        (F.floor((F.col("to") + 1) / F.pow(F.lit(2), "bits")) - 1).alias("last")).where("first <= last")
    ends = F.array_compact(F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("last") % 2 == 0, F.col("last"))))
    offset = F.call_function("shiftleft", F.col("number"), F.lit(shift) + F.col("bits"))
    return (doubled.withColumn("number", F.explode(ends)).withColumn(word, F.col(word).bitwiseOR(offset))
            .select(*keys, (F.lit(zeros) + F.col("bits")).alias("zeros")))


def fewest_networks(addresses: DataFrame, by: list[str], folder: str) -> DataFrame:
    """Per value of ``by``: the fewest networks that hold exactly the given addresses.

    Addresses and networks are ``family``, ``hi`` and ``lo`` (see :mod:`threatlake.functions.ip`); networks also
    have ``prefix_len`` and ``addresses``, the number of addresses they hold. Repeated rows change nothing.

    Each pass joins neighbours within blocks of 65,536, so no task orders more than that at once. Only full
    blocks can be part of a larger network and go on to the next pass; mostly there are none. Passes are
    written under ``folder``, which must be new.
    """
    parts, found = addresses.select(*by, "family", "hi", "lo").distinct(), []
    width = F.when(F.col("family") == 4, 32).otherwise(128)
    for zeros in range(0, 128, STEP_BITS):
        joined = _joined_parts(parts, by, zeros)
        joined.write.parquet(f"{folder}/free-bits-{zeros}")
        joined = addresses.sparkSession.read.schema(joined.schema).parquet(f"{folder}/free-bits-{zeros}")
        goes_on = (F.col("zeros") == zeros + STEP_BITS) & (F.col("zeros") < width)
        found.append(joined.where(~goes_on))
        parts = joined.where(goes_on)
        if parts.isEmpty():
            break
    return reduce(DataFrame.union, found).select(
        *by, "family", "hi", "lo", (width - F.col("zeros")).cast("int").alias("prefix_len"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("zeros")).alias("addresses"))
