"""Drop documents that fail rules of form, and hosts whose documents fail them too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm.storage import stored
from threatlake.llm.texts import let, whole, words

WORD = r"[^\x20\x09-\x0D]"


def repeated_window_words(word_array: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in the array.

    Windows are sorted with their places, so equal ones are neighbours.
    """
    def windows(ws: Column) -> Column:
        return F.zip_with(F.zip_with(F.slice(ws, 1, F.size(ws) - 2), F.slice(ws, 2, F.size(ws) - 2),
                                     lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                          F.slice(ws, 3, F.size(ws) - 2),
                          lambda ab, c: F.xxhash64(ab["a"], ab["b"], c))

    def repeats(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(placed, lambda s: F.filter(
            F.transform(s, lambda w, k: F.when((F.get(s, k - 1)["h"] == w["h"]) | (F.get(s, k + 1)["h"] == w["h"]),
                                               w["i"])), lambda i: i.isNotNull()))
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda i: F.array(i, i + 1, i + 2)))))

    return F.when(F.size(word_array) < 4, 0).otherwise(let(windows(word_array), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(repeats(found)))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, source, and what the rules look at, each over the whole text.

    Null, empty and blank texts measure zero throughout. ``n_dup_lines`` counts lines with a word
    that equal an earlier line of the same text.
    """
    text = whole("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return docs.select("doc_id", "source", F.inline(F.array(let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_window_words(ws).alias("n_repeat_words"))))))


def fails_base_rules() -> Column:
    """Too short, or more than half made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fails_form_rules() -> Column:
    """Signs of markup, tables or boilerplate in a text that the base rules let pass."""
    return ((10 * F.col("n_symbols") > 3 * F.col("n_words"))
            | (F.col("word_chars") > 20 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words"))
            | (10 * F.col("n_dup_lines") > 3 * F.col("n_words")))


def host_rates(judged: DataFrame) -> DataFrame:
    """host, n_docs, n_failed and the shrunk failure ``rate`` from rows of ``source`` and ``failed``.

    The prior is a beta distribution with the mean and the variance of the hosts' own rates, as far
    as the variance goes beyond what chance gives hosts of their sizes. A host with few documents
    stays near the common rate; one with many is judged by its own. Null is a host like any other.
    """
    hosts = stored(judged.groupBy(F.col("source").alias("host")).agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")), "hosts")
    n, failed = F.col("n_docs"), F.col("n_failed")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(failed).alias("failed"),
                     F.sum(failed * failed / n).alias("squares"), F.sum(n.cast("double") * n).alias("sizes")).first()
    if not sums["n"]:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = sums["failed"] / sums["n"]
    chance = mean * (1 - mean)
    spread = sums["squares"] - sums["n"] * mean ** 2  # weighted sum of squares between hosts
    between = (spread - (sums["hosts"] - 1) * chance) / max(sums["n"] - sums["sizes"] / sums["n"], 1e-9)
    # Strength of the prior in documents: without any difference between hosts, as good as endless.
    strength = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.withColumn("rate", (failed + strength * mean) / (n + strength))


def host_rule_verdicts(docs: DataFrame, most: float = 0.5) -> DataFrame:
    """Measures of every row of ``docs`` with ``base_failed``, ``host_rate`` and ``kept``.

    A document stays if it passes the base rules and its host's shrunk rate of failing documents
    (by any rule) is at most ``most``.
    """
    measured = stored(text_measures(docs).withColumn("base_failed", fails_base_rules())
                      .withColumn("failed", F.col("base_failed") | fails_form_rules()), "text-measures")
    rates = host_rates(measured).select("host", F.col("rate").alias("host_rate"))
    return (measured.join(rates, F.col("source").eqNullSafe(F.col("host")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= most)))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdicts for every row of ``documents``."""
    return host_rule_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rate")
