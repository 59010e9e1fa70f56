"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Each round hangs the neighbours of every node on the smallest of them, first the larger
    neighbours, then the others, until every node hangs on one that hangs on none. That takes few
    rounds even for long chains, and a node with very many links costs one partial minimum per
    task. Links with a null are skipped; an empty table gives none.
    """
    ordered = lambda t: (t.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    links = stored(ordered(links), "links")
    while (links.select("a", F.lit(1).alias("hangs")).union(links.select("b", F.lit(0))).groupBy("a")
           .agg(F.sum("hangs").alias("hangs"), F.count("*").alias("links"))
           .agg(F.count_if(F.expr("hangs > 0 and links > 1"))).first()[0]):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = stored(ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                                            F.col("least").alias("b"))), "large-stars")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(ordered(larger.join(least, "a").select("b", "least").toDF("a", "b").union(least)), "small-stars")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
