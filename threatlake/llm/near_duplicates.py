"""Near duplicates by HyperMinHash sketches, confirmed on whole shingle sets.

A sketch has one small register per bucket of shingles: the leading zeros of the bucket's least
hash and the ten bits that follow. Texts meet if all registers of one band agree. Among those that
met, the share of equal registers estimates the similarity, and texts that stay near each other
form loose groups. Only within these are the whole sets compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm.components import connected
from threatlake.llm.storage import stored
from threatlake.llm.tokens import mixed_bits, text_bytes, word_hashes

WINDOW = 5
#: At a similarity of 0.80, one pair in a million has no equal band.
BANDS, ROWS = 36, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
PLACES = np.random.default_rng(5).integers(0, 2 ** 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For each register, the order in which an empty one looks for a value among the others.
LENDERS = np.argsort(np.random.default_rng(7).random((REGISTERS, REGISTERS)), axis=1)
NOTHING = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct five-word shingles of each text, A to Z lower-cased.

    Fewer words make one shingle together; a text without words has none.
    """
    for _, data, ends in text_bytes(texts):
        hashes, bounds = word_hashes(data, ends)
        last = len(hashes) - WINDOW + 1
        windows = mixed_bits(sum((hashes[k:last + k] * PLACES[k] for k in range(WINDOW)), np.uint64(0))) \
            if last > 0 else hashes[:0]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= WINDOW:
                yield np.unique(windows[a:b - WINDOW + 1])
            else:
                yield mixed_bits(np.array([(hashes[a:b] * PLACES[:b - a]).sum() + np.uint64(b - a)]))[:b - a]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set that isn't empty. Registers without shingles borrow, as equal sets do alike."""
    values = mixed_bits(shingles ^ np.uint64(0x5851F42D4C957F2D)) | np.uint64(1)
    least = np.full(REGISTERS, NOTHING)
    np.minimum.at(least, ((shingles >> np.uint64(32)) % np.uint64(REGISTERS)).astype(np.int64), values)
    filled = least != NOTHING
    if not filled.all():
        least = np.where(filled, least, least[LENDERS[np.arange(REGISTERS), filled[LENDERS].argmax(1)]])
    zeros = 64 - np.frexp(least.astype(np.float64))[1].astype(np.uint64)
    rest = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | rest).astype(np.uint16)


def similarity_estimate(equal: np.ndarray) -> np.ndarray:
    """Jaccard similarity from counts of equal registers, less those that agree by chance.

    Two different least hashes give equal registers about once in 2^10 * 3/2 cases.
    """
    chance = 1 / (1.5 * 2 ** MANTISSA_BITS)
    return (equal / REGISTERS - chance) / (1 - chance)


def stars(linked: np.ndarray) -> list[tuple[int, int]]:
    """The first node of each component of a symmetric matrix of links, with each other node of it."""
    new, out = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        todo = [start] if new[start] else []
        new[start] = False
        while todo:
            found = np.flatnonzero(linked[todo.pop()] & new)
            new[found] = False
            out += [(start, int(f)) for f in found]
            todo += found.tolist()
    return out


def near_sketches(sketches: list[bytes], least: float) -> np.ndarray:
    """Matrix of sketches whose estimated similarity is at least ``least``."""
    registers = np.frombuffer(b"".join(sketches), np.uint16).reshape(len(sketches), REGISTERS)
    equal = np.zeros((len(registers),) * 2, np.uint8)
    for column in registers.T:
        equal += column[:, None] == column
    return similarity_estimate(equal) >= least


def near_sets(sets: list[bytes], percent: int) -> np.ndarray:
    """Matrix of sets with 100 * intersection >= percent * union."""
    sets = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.isin(sets[0], sets[1], assume_unique=True).sum()
        shared = np.array([[sizes[0], common], [common, sizes[1]]])
    else:
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(sets)), sizes), np.zeros((len(sets),) * 2)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, len(counts), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), 4096), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            shared += part @ part.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def links_of_blocks(dealt: DataFrame, content: str, near: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect the near nodes of each block (grp, i, j) of ``dealt``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(nodes: list[int], contents: list[bytes]) -> list[tuple[int, int]]:
            return [(nodes[x], nodes[y]) for x, y in stars(near(contents))] if len(nodes) > 1 else []

        last, nodes, contents, out = None, [], [], []
        for batch in batches:
            for *key, node, value in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    out += links(nodes, contents)
                    last, nodes, contents = key, [], []
                nodes.append(node)
                contents.append(value)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in out], schema)
            out = []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links(nodes, contents)], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return (dealt.select("grp", "i", "j", "node", content).repartition("grp", "i", "j")
            .sortWithinPartitions("grp", "i", "j", "node").mapInArrow(compare, "a long, b long"))


def groups_within(members: DataFrame, content: str, near: Callable[[list[bytes]], np.ndarray],
                  most: int = 500, shared: int = 32) -> DataFrame:
    """node and component of all nodes that are near others of their group, directly or through them.

    ``members`` has grp, node, n (the size of the group) and the content to compare. A group of up to
    ``most`` nodes is one block, and all its pairs are compared. A larger one is cut into blocks
    that have about ``shared`` nodes in common, which joins most of what belongs together. Then
    only nodes outside the largest component of their group are compared with all of the group,
    again in blocks. So no near pair is missed, no task holds more than about two blocks, and
    the work grows with the group, not with its square, unless many of its nodes stay apart.
    """
    blocks = F.ceil(F.col("n") / most).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    block = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    in_all = F.pmod(F.xxhash64(F.lit(1), "node"), F.col("n")) < shared
    found = connected(links_of_blocks(
        members.withColumn("i", F.explode(F.when(in_all, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(block(blocks)))))
        .withColumn("j", F.lit(0)), content, near))

    large = members.where(F.col("n") > most).join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    apart = stored(large.groupBy("grp", "component").agg(F.count("*").alias("size")).groupBy("grp").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("all"),
        F.max("size").alias("together")).where(F.col("all") > F.col("together"))
        .select("grp", "main", F.ceil(F.col("all") / most).cast("int").alias("all_blocks"),
                F.ceil((F.col("all") - F.col("together")) / most).cast("int").alias("apart_blocks")), "groups-apart")
    if apart.isEmpty():
        return found
    large = large.join(apart, "grp")
    dealt = (large.withColumn("i", every(F.col("apart_blocks"))).withColumn("j", block(F.col("all_blocks")))
             .unionByName(large.where("component <> main").withColumn("i", block(F.col("apart_blocks")))
                          .withColumn("j", every(F.col("all_blocks")))))
    return connected(links_of_blocks(dealt, content, near).union(found.select("node", "component")))


def sketched(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, sketch, and two sums of hashes that tell different sets apart."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), s.sum().astype(np.int64), mixed_bits(s).sum().astype(np.int64),
                     sketch(s).tobytes() if len(s) else None) for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *(pa.array(c, t) for c, t in zip(zip(*sets) if sets else [()] * 4,
                                                                   [pa.int64()] * 3 + [pa.binary()]))],
                ["doc_id", "text_hash", "n_shingles", "sum1", "sum2", "sketch"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        measure, "doc_id long, text_hash long, n_shingles long, sum1 long, sum2 long, sketch binary")


def with_sets(docs: DataFrame) -> DataFrame:
    """node and shingles, the whole set, of each text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())],
                ["node", "shingles"])

    return docs.select("node", "text").mapInArrow(measure, "node long, shingles binary")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Texts are linked if their shingle sets have 100 * intersection >= percent * union.
    ``component_id`` is the smallest doc_id that links lead to, and that document is kept. Texts
    with equal sets are compared once. Null, empty and blank texts are linked with nothing. Rows
    without a doc_id are linked too, but never name a component of other rows. Rows that repeat a
    doc_id are each judged by their own text.
    """
    rows = stored(sketched(docs), "sketches")
    texts = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy("sum1", "sum2")
                   .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("sketch").alias("sketch"))
                   .select("sum1", "sum2", F.xxhash64("sum1", "sum2").alias("node"), "first.*", "sketch"), "different-sets")
    bands = stored(texts.select("node", F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.substring("sketch", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)))).alias("grp")),
        "bands")
    # Texts that agree in many bands meet in all of them; of groups with the same members one is enough.
    met = stored(bands.groupBy("grp").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("members2")).where("n > 1")
        .groupBy("n", "members", "members2").agg(F.min("grp").alias("grp")).select("grp", "n"), "met")
    # Five standard errors of the estimate below the limit.
    loose_least = percent / 100 - 4.5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    loose = groups_within(bands.join(met, "grp").join(texts.select("node", "sketch"), "node"), "sketch",
                          lambda sketches: near_sketches(sketches, loose_least))
    loose = stored(loose.withColumnRenamed("component", "grp"), "loose-groups")
    sizes = loose.groupBy("grp").agg(F.count("*").alias("n"))
    needed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(
        texts.join(loose, "node").select("node", "doc_id", "text_hash"), ["doc_id", "text_hash"])
    sets = stored(with_sets(needed), "shingle-sets")
    found = groups_within(loose.join(sizes, "grp").join(sets, "node"), "shingles",
                          lambda sets: near_sets(sets, percent))
    members = stored(texts.join(found, "node").select("sum1", "sum2", "doc_id", "component"), "members")
    names = members.groupBy("component").agg(F.min("doc_id").alias("name"))
    named = stored(texts.select("sum1", "sum2", "doc_id").join(
        members.join(names, "component").select("sum1", "sum2", "name"), ["sum1", "sum2"], "left").select(
        "sum1", "sum2", F.coalesce("name", "doc_id").alias("component_id")), "components")
    return (rows.join(named, ["sum1", "sum2"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "text_hash", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    Rows that share a doc_id and are kept by their texts all stay.
    """
    go = near_duplicates(docs, percent).where("not kept").select(
        F.col("doc_id").alias("id"), "text_hash").distinct()
    return docs.join(go, (F.col("doc_id") == F.col("id")) & (F.xxhash64(docs["text"]) == F.col("text_hash")), "left_anti")
