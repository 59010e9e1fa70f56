"""Network blocklist lines: ``<cidr> ; <id>`` with comments, blanks and malformed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.ip import mask_hi, mask_lo, with_ip, with_ip_text
from threatlake.functions.text import trim_ws

NETWORK_COLUMNS = ["fetch_id", "pos", "cidr", "family", "network", "prefix_len"]


def check_networks(items: DataFrame) -> DataFrame:
    """Parse blocklist lines into networks.

    Blank lines and lines starting with '#' or ';' give nothing.  Otherwise the trimmed
    text before the first ';' is an address with an optional ``/len``; host bits are
    allowed and cleared, a bare address is a full-length network.  The result carries the
    masked ``hi``/``lo`` words for range matching and the canonical network text.
    """
    kept = (items.select("fetch_id", "pos", "run_date", trim_ws(F.col("line")).alias("item"))
            .filter((F.col("item") != "") & ~F.col("item").startswith("#")
                    & ~F.col("item").startswith(";")))
    parts = kept.select(
        "fetch_id", "pos", "run_date", "item",
        trim_ws(F.substring_index(F.col("item"), ";", 1)).alias("cidr"),
    ).select(
        "*",
        F.substring_index(F.col("cidr"), "/", 1).alias("_addr"),
        F.when(F.instr(F.col("cidr"), "/") > 0,
               F.regexp_extract(F.col("cidr"), r"^[^/]*/(.*)$", 1)).alias("_len_text"),
    )
    parsed = with_ip(parts, "_addr", "_net_")
    family = F.col("_net_family")
    max_len = F.when(family == 4, F.lit(32)).otherwise(F.lit(128))
    len_text = F.col("_len_text")
    prefix = F.when(len_text.isNull(), max_len).when(len_text.rlike(r"^[0-9]{1,3}$"),
                                                     len_text.cast("int"))
    typed = parsed.select(
        "fetch_id", "pos", "run_date", "cidr", "item", family.alias("family"),
        prefix.alias("prefix_len"), F.col("_net_hi").alias("_hi"), F.col("_net_lo").alias("_lo"),
    ).withColumn("reasons", F.array_compact(F.array(
        F.when(F.col("family").isNull(), F.lit("malformed address")),
        F.when(F.col("family").isNotNull()
               & ~F.coalesce(F.col("prefix_len").between(
                   0, F.when(F.col("family") == 4, F.lit(32)).otherwise(F.lit(128))),
                   F.lit(False)),
               F.lit("prefix length out of range")),
    )))
    ok = F.size("reasons") == 0
    masked = (typed
              .withColumn("hi", F.when(ok, mask_hi(F.col("family"), F.col("_hi"), F.col("prefix_len"))))
              .withColumn("lo", F.when(ok, mask_lo(F.col("family"), F.col("_lo"), F.col("prefix_len"))))
              .drop("_hi", "_lo"))
    return with_ip_text(masked, "family", "hi", "lo", "network")
