"""Text quality as a generalised additive model with pairwise interactions.

Each measure of a text, and each of some pairs of measures, has a lookup table of its own. Shallow
trees, boosted in turn over all measures and then over the pairs, fill the tables; a score is the
sum of one entry from each, so its reasons can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm.tokens import mixed_bits, text_bytes, word_hashes

#: Kinds of characters, each measured as a share of the bytes of a text.
KINDS = {"marks": b"#*$%&<>", "bars": b"|", "shouts": b"!", "stops": b".,;:?", "digits": b"0123456789",
         "capitals": bytes(range(65, 91)), "beyond_ascii": bytes(range(128, 256)), "breaks": b"\n",
         "other_signs": b"@^_~=+/\\{}[]()\"'`-"}
KIND_OF_BYTE = np.zeros(256, np.int64)
for number, kind in enumerate(KINDS.values(), 1):
    KIND_OF_BYTE[list(kind)] = number
MEASURES = ["words", "word_length", "different_words", "repeated_triples", "commonest_word", *KINDS]


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES for each text, over the whole text; zeros for texts without words."""
    rows = []
    for _, data, ends in text_bytes(texts):
        hashes, bounds = word_hashes(data, ends)
        n_bytes = np.maximum(np.diff(ends), 1)
        out = np.zeros((len(ends) - 1, len(MEASURES)), np.float32)
        out[:, 0] = np.log1p(np.diff(bounds))
        cells = np.repeat(np.arange(len(out)) * (len(KINDS) + 1), np.diff(ends)) + KIND_OF_BYTE[data]
        counts = np.bincount(cells, minlength=len(out) * (len(KINDS) + 1)).reshape(len(out), -1)
        out[:, 5:] = counts[:, 1:] / n_bytes[:, None]
        out[:, 1] = n_bytes / np.maximum(np.diff(bounds), 1)
        triples = mixed_bits(hashes[:-2] + np.uint64(3) * mixed_bits(hashes[1:-1] + np.uint64(5) * hashes[2:]))
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                words = np.sort(hashes[a:b])
                new = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
                out[i, 2] = len(new) / (b - a)
                out[i, 4] = np.diff(np.append(new, b - a)).max() / (b - a)
            if b > a + 2:
                found = np.sort(triples[a:b - 2])
                out[i, 3] = np.mean(found[1:] == found[:-1]) if b > a + 3 else 0
        out[np.diff(bounds) == 0] = 0
        rows.append(out)
    return np.concatenate(rows) if rows else np.zeros((0, len(MEASURES)), np.float32)


def cut_gains(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Gain of each cut of the last axis, from sums of gradients and weights per bin."""
    left_g, left_h = np.cumsum(g, -1)[..., :-1], np.cumsum(h, -1)[..., :-1]
    all_g, all_h = g.sum(-1, keepdims=True), h.sum(-1, keepdims=True)
    return left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1)


def small_tree(g: np.ndarray, h: np.ndarray, splits: int = 2) -> np.ndarray:
    """Values per bin of a tree with few splits: the best cut first, then the better of its sides."""
    cuts = [0, len(g)]
    for _ in range(splits):
        best = max(((gains.max() - g[a:b].sum() ** 2 / (h[a:b].sum() + 1), a + int(gains.argmax()) + 1)
                    for a, b in zip(cuts, cuts[1:]) if b - a > 1
                    for gains in [cut_gains(g[a:b], h[a:b])]), default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def small_pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values per pair of bins of a tree that cuts one measure and then each side by the other; its gain."""
    top_g, top_h = np.cumsum(g, 0)[:-1], np.cumsum(h, 0)[:-1]
    gains = cut_gains(top_g, top_h).max(-1) + cut_gains(g.sum(0) - top_g, h.sum(0) - top_h).max(-1)
    row, out = int(gains.argmax()) + 1, np.zeros(g.shape)
    for rows in (slice(0, row), slice(row, None)):
        side_g, side_h = g[rows].sum(0), h[rows].sum(0)
        out[rows] = small_tree(side_g, side_h, 1)
    return out, float(gains.max() - g.sum() ** 2 / (h.sum() + 1))


@dataclass
class PairwiseGam:
    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1: the sum of each row's table entries, through the logistic function."""
        at = self.bins(x)
        total = np.full(len(x), self.start)
        for k, table in enumerate(self.tables):
            total += table[at[k]]
        for (i, j), table in self.pairs.items():
            total += table[at[i], at[j]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, n_bins: int = 32, n_pairs: int = 8, rounds: int = 150,
        rate: float = 0.1) -> PairwiseGam:
    """Boost the tables of single measures, then those of the pairs that explain most of the rest.

    Without rows every score is one half; with one label only it is near that label.
    """
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, n_bins + 1)[1:-1])) if len(x) else np.zeros(0)
             for k in range(x.shape[1])]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = PairwiseGam(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    at, total = model.bins(x), np.full(len(y), model.start)

    def sums(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, n), np.bincount(cells, p * (1 - p), n)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * small_tree(*sums(at[k], len(table)))
            table += step
            total += step[at[k]]
    shapes = {(i, j): (len(model.tables[i]), len(model.tables[j])) for i, j in combinations(range(len(edges)), 2)
              if len(edges[i]) and len(edges[j])}
    cells = {p: at[p[0]] * shapes[p][1] + at[p[1]] for p in shapes}
    tree = lambda p: small_pair_tree(*(s.reshape(shapes[p]) for s in sums(cells[p], shapes[p][0] * shapes[p][1])))
    gains = {p: tree(p)[1] for p in shapes}
    model.pairs = {p: np.zeros(shapes[p]) for p in sorted(gains, key=gains.get, reverse=True)[:n_pairs]}
    for _ in range(rounds // 3):
        for p, table in model.pairs.items():
            step = rate * tree(p)[0]
            table += step
            total += step.ravel()[cells[p]]
    return model


def learns_from(doc_id: Column) -> Column:
    """Whether labels of a document may be learnt from; the other fifth is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> PairwiseGam:
    """Fit the model to ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    At most ``max_rows`` labels are used, drawn by a hash of doc_id. Held-out documents and null
    labels are left out. Only the measures of those texts reach the driver.
    """
    drawn = (labels.where(F.col("quality").isNotNull() & learns_from(F.col("doc_id")))
             .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("y"))
             .orderBy(F.xxhash64("labelled"), "labelled", "y").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_measures(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["y"], *map(pa.array, x.T)], ["y", *MEASURES])

    rows = texts.select("text", "y").mapInArrow(
        measure, "y double, " + ", ".join(f"{m} float" for m in MEASURES)).toPandas()
    rows = rows.sort_values(list(rows.columns))  # the same sums whatever order rows come in
    return fit(rows[MEASURES].to_numpy(np.float32), rows["y"].to_numpy())


def scored(docs: DataFrame, model: PairwiseGam) -> DataFrame:
    """doc_id and score of every row of ``docs``; null and empty texts have one too."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.score(text_measures(batch["text"])))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(docs, model).select("doc_id", (~learns_from(F.col("doc_id"))).alias("held_out"), "score",
                                      (F.col("score") >= 0.3).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    model = train(docs, labels)
    text = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_measures(batch.column(text))) >= least))

    return docs.mapInArrow(good, docs.schema)
