"""Address-in-network matching as an equi-join.

Spark plans ``ip BETWEEN start AND end`` as a nested-loop join.  Instead, each address
is masked to every prefix length that occurs in the blocklist for its family (at most
33 for IPv4 and 129 for IPv6) and equi-joined on (family, prefix length, masked words).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.functions.ip import mask_hi, mask_lo, with_ip


def addresses_in_networks(addresses: DataFrame, address: str, networks: DataFrame) -> DataFrame:
    """Rows of ``addresses`` whose ``address`` text lies inside any valid network.

    ``networks`` carries ``family``, ``prefix_len``, ``hi`` and ``lo`` (host bits cleared)
    and only valid rows.  IPv4 and IPv6 never match each other; unparseable addresses
    never match.  Output: the input rows (semi-join), each at most once.
    """
    nets = networks.select("family", "prefix_len", "hi", "lo").distinct()
    # At most 33 + 129 rows: one per (family, prefix length) present.
    lengths = nets.select("family", "prefix_len").distinct()
    parsed = with_ip(addresses, address, "_a_").filter(F.col("_a_family").isNotNull())
    expanded = parsed.join(F.broadcast(lengths.withColumnRenamed("family", "_a_family")),
                           "_a_family")
    keyed = expanded.select(
        *addresses.columns,
        F.col("_a_family").alias("_family"), F.col("prefix_len").alias("_len"),
        mask_hi(F.col("_a_family"), F.col("_a_hi"), F.col("prefix_len")).alias("_hi"),
        mask_lo(F.col("_a_family"), F.col("_a_lo"), F.col("prefix_len")).alias("_lo"))
    hits = keyed.join(
        nets.select(F.col("family").alias("_family"), F.col("prefix_len").alias("_len"),
                    F.col("hi").alias("_hi"), F.col("lo").alias("_lo")),
        ["_family", "_len", "_hi", "_lo"], "left_semi")
    return hits.select(*addresses.columns).distinct()
