"""Ransomware groups and the groups they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.functions.text import name_key
from threatlake.operators.dedup import last_in_feed
from threatlake.plans.stores import new_run_token
from threatlake.plans.tables import Tables
from threatlake.session import default_store


def followed(links: DataFrame, folder: str) -> DataFrame:
    """Where the parents of each node lead: key, ``to``, ``steps``, and ``least``, the smallest key on the way.

    Each round doubles the steps, so long lineages take few rounds. They end at a node without parent, or
    after as many steps as there are nodes, which is somewhere on a circle. ``links`` has one row per key
    (key, parent); every parent is a key. Rounds are written under ``folder``, which must be new.
    """
    spark = links.sparkSession
    state = links.select("key", F.coalesce("parent", "key").alias("to"), F.when(F.col("parent").isNull(), 0).otherwise(1)
                         .cast("long").alias("steps"), F.col("parent").alias("least"))
    nodes, done = None, 0
    while True:
        state.write.parquet(f"{folder}/round-{done}")
        state = spark.read.parquet(f"{folder}/round-{done}")
        nodes, done = nodes or state.count(), done + 1
        ahead = state.select(F.col("key").alias("to"), F.col("to").alias("then"), F.col("steps").alias("more"),
                             F.col("least").alias("lower"))
        joined = state.join(ahead, "to")
        if joined.where("more > 0").isEmpty() or 2 ** (done - 1) >= nodes:
            return state
        state = joined.select("key", F.col("then").alias("to"), (F.col("steps") + F.col("more")).alias("steps"),
                              F.least("least", "lower").alias("least"))


def lineages(links: DataFrame, folder: str) -> DataFrame:
    """key, ``root`` and ``generation`` (steps to the root) of every node; the smallest key of a circle is its root."""
    found = followed(links, f"{folder}/circles")
    open_ends = found.select(F.col("key").alias("to"), "least").join(found.where("steps > 0").select("to").distinct(), "to")
    # A node that others lead to and that has a parent itself lies on a circle, and has been all around it.
    roots = open_ends.where("least is not null").select(F.col("least").alias("key")).distinct().withColumn("is_root", F.lit(True))
    cut = links.join(roots, "key", "left").select("key", F.when(F.col("is_root").isNull(), F.col("parent")).alias("parent"))
    return followed(cut, f"{folder}/lineages").select("key", F.col("to").alias("root"), F.col("steps").cast("int").alias("generation"))


def group_lineages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per ransomware group: the original group it goes back to, its own posts, and those of the whole lineage."""
    t = Tables(spark, root)
    profiles = last_in_feed(t.group_records.withColumn("key", name_key(F.col("name"))).where("key is not null"), ["key"]).select(
        "key", F.nullif(name_key(F.col("lineage")), F.lit("")).alias("parent"))
    posts = t.post_records.select(name_key(F.col("group_name")).alias("key")).where("key is not null").groupBy("key").agg(
        F.count("*").alias("posts"))
    keys = profiles.select("key").union(profiles.select("parent").where("parent is not null")).union(posts.select("key")).distinct()
    links = keys.join(profiles, "key", "left")
    found = lineages(links, f"{store or default_store(spark, root, 'group_lineages')}/{new_run_token()}")
    groups = found.join(links, "key").join(posts, "key", "left").na.fill(0, ["posts"])
    totals = groups.groupBy("root").agg(F.count("*").alias("lineage_groups"), F.sum("posts").alias("lineage_posts"))
    return groups.join(totals, "root").select(F.col("key").alias("group_key"), "parent", "root", "generation", "posts",
                                              "lineage_groups", "lineage_posts")
