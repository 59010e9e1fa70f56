"""Mix sources to target weights by ordered random sampling of whole documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlake.llm.shards import running_totals
from threatlake.llm.storage import stored
from threatlake.llm.texts import whole, word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source should give: source, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times all
    words. A target stops at ``most`` times its source's size; the excess goes to the others by
    weight. Sorted by size per weight, the sources that stop come first, which one pass shows.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy((F.col("room") / F.col("weight")), F.col("turn"))
    earlier, later = (by_room.rowsBetween(Window.unboundedPreceding, -1),
                      by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("turn", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                               (F.col("turn") % len(weights) + 1).cast("int")))
            .withColumn("room", most * F.col("source_size"))
            .withColumn("pool", share * F.sum("source_size").over(everything))
            .withColumn("left", F.col("pool") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0)))
            .withColumn("full", F.col("left") * F.col("weight") / F.sum("weight").over(later) >= F.col("room"))
            .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
            .withColumn("open_words", F.col("pool")
                        - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(everything), F.lit(0.0)))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("room"))
                    .otherwise(F.col("open_words") * F.col("weight") / F.col("open_weight")).alias("target")))


def with_chances(sizes: DataFrame, rule: DataFrame, tilt: float) -> DataFrame:
    """Add ``scale`` to the rule: one more copy of a document has the chance min(1, scale * size ** tilt).

    The chances of a source make up the ``extra`` words that whole copies leave open. Its longest documents may
    reach 1 and are certain; the others share what these leave. Only the distinct sizes of a source
    are ordered, which are no more than its longest document has words.
    """
    longer = Window.partitionBy("source").orderBy(F.desc("size"))
    counts = sizes.where("size > 0").groupBy(F.col("source"), "size").agg(F.count("*").alias("n"))
    extra = rule.select(F.col("source").alias("of"), "extra")
    power = F.pow("size", F.lit(tilt))
    left = (counts.join(extra, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("left", F.col("extra") - F.coalesce(
                F.sum(F.col("n") * F.col("size")).over(longer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("shared", F.sum(F.col("n") * F.col("size") * power).over(
                longer.rowsBetween(0, Window.unboundedFollowing))))
    # The first size that isn't certain has the scale of all that follow.
    scales = left.where(F.col("left") * power < F.col("shared")).groupBy("of").agg(
        F.max_by(F.col("left") / F.col("shared"), "size").alias("scale"))
    return rule.join(scales, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").na.fill(0.0, ["scale"])


def sampling_rule(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                  tilt: float = 0.5, near: float = 0.001, seed: int = 17) -> DataFrame:
    """How often to take the documents of each source, from rows of doc_id, source and size.

    Every document of a source first gets the whole copies that its target surely needs. One more goes to some
    by Pareto order sampling: each document has a chance of its own, which grows with its size to the power
    ``tilt`` (0: all alike), draws a random number from its doc_id, and is ranked by the odds of
    that number over the odds of its chance. Certain documents come first.

    In the order of ranks, documents are taken while they fit into the words still missing. One that doesn't
    is passed over, and so are longer ones after it. This ends when less than ``near`` of the target is
    missing or no document fits. So the rule is one row per source: ``copies``, ``scale`` and
    ``steps``, each of which takes the sizes up to ``fits`` among the ranks up to ``upto``.
    """
    targets = stored(source_targets(sizes, weights, share, most), "targets").withColumn(
        "times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    copies = targets.withColumn("copies", F.floor("times").cast("int")).withColumn(
        "extra", F.col("target") - F.col("copies") * F.col("source_size")).drop("times")
    rule = stored(with_chances(sizes, copies, tilt).withColumn("tilt", F.lit(float(tilt))), "chances")
    ranked = stored(with_ranks(sizes, rule, seed).where("size > 0 and scale > 0").select("source", "rank", "size"), "ranked")
    missing = rule.where("scale > 0").select(F.col("source").alias("of"), F.col("extra").alias("missing"),
                                             (near * F.col("target")).alias("enough"), F.lit(-1.0).alias("after"))
    steps = []
    while not missing.isEmpty():
        fitting = ranked.join(missing, F.col("source").eqNullSafe(F.col("of"))).where("rank > after and size <= missing")
        totals = running_totals(fitting.select("source", "rank", "size"), ["source", "rank"], "size")
        placed = stored(totals, "fitting")
        start = placed.groupBy(F.col("source").alias("from")).agg(F.min("amount_before").alias("start"))
        # Written, so that Spark knows how few rows it has and needn't deal a source's documents to one task.
        bounds = stored(missing.join(start, F.col("of").eqNullSafe(F.col("from"))).drop("from"), "bounds")
        step = stored(
            placed.join(bounds, F.col("source").eqNullSafe(F.col("of")))
            .where("amount_before - start + size <= missing")
            .groupBy("of", "missing", "enough").agg(F.max("rank").alias("upto"), F.sum("size").alias("got")), "step")
        steps.append(step.select("of", F.struct("upto", F.col("missing").alias("fits")).alias("step")))
        missing = step.select("of", (F.col("missing") - F.col("got")).alias("missing"), "enough",
                              F.col("upto").alias("after")).where("missing > enough")
    if not steps:
        return rule.withColumn("steps", F.expr("cast(array() AS array<struct<upto: double, fits: double>>)"))
    found = reduce(DataFrame.union, steps).groupBy("of").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return stored(rule.join(found, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "sampling-rule")


def with_ranks(sizes: DataFrame, rule: DataFrame, seed: int) -> DataFrame:
    """Join each row of doc_id, source and size with its source's rule; add its ``chance`` and ``rank``."""
    rule = rule.withColumnRenamed("source", "rule_source")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return (sizes.join(rule, sizes["source"].eqNullSafe(rule["rule_source"])).drop("rule_source")
            .withColumn("chance", F.when(F.col("size") > 0, F.least(F.lit(1.0), F.col("scale") * F.pow("size", "tilt")))
                        .otherwise(0.0))
            .withColumn("rank", F.when(F.col("chance") > 0, draw / (1 - draw) * (1 - F.col("chance")) / F.col("chance"))
                        .otherwise(F.lit(float("inf")))))


def taken_copies(sizes: DataFrame, rule: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``taken_copies`` to rows of doc_id, source and size (and others); the rule must use ``seed`` too.

    Rows that share a doc_id, source and size are taken or left together. Documents without words get
    the whole copies of their source and no more; they add nothing to the mix.
    """
    step = F.get(F.filter("steps", lambda s: F.col("rank") <= s["upto"]), F.lit(0))
    return with_ranks(sizes, rule, seed).withColumn(
        "taken_copies", F.col("copies") + F.when(F.col("size") <= step["fits"], 1).otherwise(0))


def sizes_of(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(whole("text")).alias("size"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``."""
    sizes = stored(sizes_of(spark.read.parquet(f"{folder}/documents.parquet")), "sizes")
    return taken_copies(sizes, sampling_rule(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, repeated as often as taken."""
    rule = sampling_rule(stored(sizes_of(docs), "sizes"))
    packed = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(whole("text")).alias("size"))
    return (taken_copies(packed, rule)
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("taken_copies")))).select("doc.*"))
