"""Log probability of texts under a word-pair model with Katz backoff.

Pairs seen up to five times are discounted by Good-Turing. What that frees, and one count more, goes
to words that never followed, by their own frequency, so that the probabilities after every word sum
to one. All words and all their pairs are counted over all texts, each pair in one part, and what
follows each word is a table partitioned by that word.

A part has all pairs that end in one word, so it knows how often the word stands anywhere. Only words
with at least one in 65,000 of all tokens, of which there is a fixed number, are spread over all parts;
every task knows their counts. Batches of texts count their pairs before they send them, so a pair
that is everywhere comes once from each batch.

A text is lower-cased (A to Z) and cut into words; an end token follows the last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm.storage import stored
from threatlake.llm.tokens import mixed_bits, text_bytes, word_hashes

NO_ID = np.iinfo(np.int64).min
END = np.uint64(0x51ED270B0A1F3C65)
START = np.uint64(0x2545F4914F6CDD1D)
MOST_COMMON = 65_000
DISCOUNTED = 5
#: Tokens that travel together, and documents at most; an index of 16 bits names a document.
BATCH_TOKENS, BATCH_DOCS = 1_000_000, 60_000
#: Tokens whose pairs are counted at once. A task takes one part after the other.
PART_TOKENS = 1_500_000
#: Common words travel as their place in the list that every task has, others as RARE and their hash.
RARE = np.uint16(65_535)

Batches = Iterator[pa.RecordBatch]


def learns_from(doc_id: Column) -> Column:
    """Whether the model learns from a document; the other seventh is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 != 2, F.lit(True))


def token_runs(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """doc_id, whether to learn, number of tokens, and token hashes of runs of whole texts."""
    for batch in batches:
        ids = batch["doc_id"].fill_null(int(NO_ID)).to_numpy()
        learn = batch["learn"].to_numpy(zero_copy_only=False)
        for row, data, ends in text_bytes(batch["text"]):
            hashes, bounds = word_hashes(data, ends)
            rows = slice(row, row + len(ends) - 1)
            yield ids[rows], learn[rows], np.diff(bounds) + 1, np.insert(hashes, bounds[1:], END)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (a hash) and n over all texts to learn from."""
    def count(batches: Batches) -> Batches:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(waiting or [np.zeros(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for _, learn, lengths, tokens in token_runs(batches):
            waiting.append(tokens[np.repeat(learn, lengths)])
            size += len(waiting[-1])
            if size > 4 * BATCH_TOKENS:
                yield counted()
                waiting, size = [], 0
        yield counted()

    return docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Counts of all tokens together, of different words, and of the common words one by one."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
        self.tokens, self.different = total["n"], total["words"]
        # No more than MOST_COMMON words can each have this share of all tokens.
        common = counts.where(F.col("n") * MOST_COMMON >= self.tokens).toPandas()
        hashes = common["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.n = hashes[order], common["n"].to_numpy(np.int64)[order]
        self.space = self.tokens + self.different + 1

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token in the list of common words, else RARE."""
        if not len(self.hashes):
            return np.full(len(tokens), RARE)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at.astype(np.uint16), RARE)

    def common_counts(self, places: np.ndarray) -> np.ndarray:
        """How often the word at each place stands in all texts to learn from, 0 if it isn't common."""
        return np.append(self.n, 0)[np.where(places == RARE, len(self.n), places)]

    def tokens_at(self, places: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Tokens from their places, and the hashes of the rare ones in turn."""
        tokens = np.append(self.hashes, np.uint64(0))[np.where(places == RARE, len(self.hashes), places)]
        tokens[places == RARE] = rare
        return tokens


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed_bits(before * np.uint64(3) + mixed_bits(word))


def arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in columns.split(", "))])


#: Different pairs of a batch with their counts in texts to learn from and the number of texts that have them;
#: then those texts (owner), and how often each has the pair.
DEALT = ("batch long, part int, docs binary, lengths binary, "
         "before binary, word binary, rare_before binary, rare_word binary, n binary, texts binary, owner binary, times binary")


def dealt(docs: DataFrame, words: Words, parts: int) -> DataFrame:
    """Pairs of all texts by the part that counts them, a row per batch of texts and part.

    Part 0 also has the ids and lengths of the texts.
    """
    def deal(batches: Batches) -> Batches:
        def rows(runs: list, number_of_batch: int) -> pa.RecordBatch:
            ids, learn, lengths, word = (np.concatenate(c) for c in zip(*runs))
            owner = np.repeat(np.arange(len(ids), dtype=np.uint16), lengths)
            before = np.concatenate([[START], word[:-1]])
            before[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = START
            key, place = pair_keys(before, word), words.places(word)
            place_before = np.where(before == START, RARE, np.append(RARE, place[:-1]))
            part = (mixed_bits(np.where(place != RARE, key, word)) % np.uint64(parts)).astype(np.int32)
            # Pairs with the same second word stand together, which packs well. Stable, so the owners of a pair ascend.
            by_word = mixed_bits(word) >> np.uint64(32) << np.uint64(32) | key >> np.uint64(32)
            order = np.lexsort((by_word, part))
            key, part, owner, before, word, place, place_before = (
                c[order] for c in (key, part, owner, before, word, place, place_before))
            new_pair = np.concatenate([[True], key[1:] != key[:-1]])
            pair = np.flatnonzero(new_pair)
            entry = np.flatnonzero(new_pair | np.concatenate([[True], owner[1:] != owner[:-1]]))
            rare, rare_before = pair[place[pair] == RARE], pair[place_before[pair] == RARE]
            of_pairs = {"before": place_before[pair], "word": place[pair],
                        "n": np.add.reduceat(learn[owner].astype(np.int64), pair).astype(np.uint32),
                        "texts": np.diff(np.searchsorted(entry, np.append(pair, len(key)))).astype(np.uint32)}
            of_entries = {"owner": owner[entry], "times": np.diff(np.append(entry, len(key))).astype(np.uint32)}
            cuts = [(columns, np.searchsorted(part[at], np.arange(parts + 1)))
                    for columns, at in ((of_pairs, pair), (of_entries, entry), ({"rare_word": word[rare]}, rare),
                                        ({"rare_before": before[rare_before]}, rare_before))]
            extra = {"docs": ids.tobytes(), "lengths": lengths.astype(np.int64).tobytes()}
            batch = (TaskContext.get().partitionId() << 24) + number_of_batch
            return pa.RecordBatch.from_pylist(
                [{"batch": batch, "part": p} | (extra if p == 0 else {})
                 | {name: c[cut[p]:cut[p + 1]].tobytes() for columns, cut in cuts for name, c in columns.items()}
                 for p in range(parts) if p == 0 or cuts[0][1][p] < cuts[0][1][p + 1]], schema)

        runs, n_docs, n_tokens, n_batches = [], 0, 0, 0
        for run in token_runs(batches):
            for start in range(0, len(run[0]), BATCH_DOCS):
                ends = np.concatenate([[0], np.cumsum(run[2])])
                piece = slice(start, start + BATCH_DOCS)
                part = (*(c[piece] for c in run[:3]), run[3][ends[start]:ends[min(start + BATCH_DOCS, len(run[0]))]])
                if runs and (n_docs + len(part[0]) > BATCH_DOCS or n_tokens + len(part[3]) > BATCH_TOKENS):
                    yield rows(runs, n_batches)
                    runs, n_docs, n_tokens, n_batches = [], 0, 0, n_batches + 1
                runs.append(part)
                n_docs, n_tokens = n_docs + len(part[0]), n_tokens + len(part[3])
        if runs:
            yield rows(runs, n_batches)

    schema = arrow_schema(DEALT)
    return docs.mapInArrow(deal, DEALT)


#: Sums of a batch's texts (owner) from one part.
SUMS = ("batch long, docs binary, lengths binary, owner binary, unknown binary, word_log binary, few binary, "
        "pair_log binary")
#: Of pairs with one first word: how many were seen 1 to 6 times, the counts above 5, and the counts of their
#: second words with one added to each.
FOLLOWERS = "before long, " + "".join(f"seen{c} long, " for c in range(1, DISCOUNTED + 2)) + "seen_more long, share long"
#: A text that has pairs never seen, which begin with ``before``.
UNSEEN = "text long, times long"


def counted(parts: DataFrame, words: Words, n_parts: int) -> DataFrame:
    """Count pairs within each part; rows of SUMS, of FOLLOWERS, and of UNSEEN with ``before``."""
    columns = f"{SUMS}, {FOLLOWERS}, {UNSEEN}"
    schema = arrow_schema(columns)

    def table(**values: np.ndarray | list) -> pa.RecordBatch:
        size = len(next(iter(values.values())))
        return pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) if f.name in values else pa.nulls(size, f.type)
                                           for f in schema], schema=schema)

    def count(rows: list[dict]) -> Batches:
        of = lambda row, name, kind: np.frombuffer(row[name], kind)
        all_of = lambda name, kind: np.concatenate([of(r, name, kind) for r in rows])
        place, n = all_of("word", np.uint16), all_of("n", np.uint32)
        before = words.tokens_at(all_of("before", np.uint16), all_of("rare_before", np.uint64))
        word = words.tokens_at(place, all_of("rare_word", np.uint64))
        _, first, at = np.unique(pair_keys(before, word), return_index=True, return_inverse=True)
        n = np.bincount(at, n, len(first)).astype(np.int64)
        before, word = before[first], word[first]
        word_n = words.common_counts(place[first])
        rare = word_n == 0
        _, which = np.unique(word[rare], return_inverse=True)
        word_n[rare] = np.bincount(which, n[rare])[which]

        start = 0
        for row in rows:
            texts, owner, times = of(row, "texts", np.uint32), of(row, "owner", np.uint16), of(row, "times", np.uint32)
            pair = np.repeat(at[start:start + len(texts)], texts)
            start += len(texts)
            owners, own = np.unique(owner, return_inverse=True)
            seen, logs = n[pair], np.log10(word_n[pair] + 1)
            few, new = (seen > 0) & (seen <= DISCOUNTED), seen == 0
            total = lambda values, size=len(owners), own=own: np.bincount(own, values, size)
            sums = {"owner": owners, "unknown": total(times * (word_n[pair] == 0)).astype(np.int32),
                    "word_log": total(times * logs).astype(np.float32),
                    "few": np.bincount(own[few] * DISCOUNTED + seen[few] - 1, times[few],
                                       len(owners) * DISCOUNTED).astype(np.int32),
                    "pair_log": total(times * np.where(new, logs - np.log10(words.space), np.log10(np.maximum(seen, 1)))
                                      ).astype(np.float32)}
            yield table(batch=[row["batch"]], docs=[row["docs"]], lengths=[row["lengths"]],
                        **{name: [c.tobytes()] for name, c in sums.items()})
            yield table(before=before[pair[new]].view(np.int64), times=times[new].astype(np.int64),
                        text=(row["batch"] << 16) + owner[new].astype(np.int64))

        before, n, share = before[n > 0], n[n > 0], word_n[n > 0] + 1
        before, at = np.unique(before, return_inverse=True)
        total = lambda values: np.bincount(at, values, len(before)).astype(np.int64)
        yield table(before=before.view(np.int64), seen_more=total(np.where(n > DISCOUNTED, n, 0)), share=total(share),
                    **{f"seen{c}": total(n == c) for c in range(1, DISCOUNTED + 2)})

    return (parts.repartition(n_parts, "part").sortWithinPartitions("part")
            .mapInArrow(lambda batches: (out for rows in groups_of(batches, "part") for out in count(rows)), columns))


def groups_of(batches: Batches, key: str) -> Iterator[list[dict]]:
    """Rows with the same key, from batches sorted by it."""
    rows: list[dict] = []
    for batch in batches:
        for at in range(len(batch)):  # one by one, as a batch can hold many large rows
            row = batch.slice(at, 1).to_pylist()[0]
            if rows and row[key] != rows[0][key]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def discounts(different: np.ndarray) -> np.ndarray:
    """Factors for counts 1 to 5 from how many pairs were seen 1 to 6 times; 1 where that says nothing."""
    out = np.ones(DISCOUNTED)
    if different.all():
        c = np.arange(1, DISCOUNTED + 1)
        last = (DISCOUNTED + 1) * different[-1] / different[0]
        found = ((c + 1) * different[1:] / (c * different[:-1]) - last) / (1 - last) if last < 1 else out
        out = np.where((found > 0) & (found <= 1), found, out)
    return out


def backoff_weights(followers: DataFrame, factor: np.ndarray, space: int) -> DataFrame:
    """before and weight: the log10 of what is left for words that never followed, per share of them.

    It is in counts of the first word. Words that nothing is known to follow have a weight of 0.
    """
    names = [c.split()[0] for c in FOLLOWERS.split(", ")[1:]]
    # Each count leaves what its discount takes off, and one count more is left for every word.
    left = sum((F.col(f"seen{c}") * float(c * (1 - f)) for c, f in enumerate(factor, 1)), F.lit(1.0))
    return followers.groupBy("before").agg(*(F.sum(c).alias(c) for c in names)).select(
        "before", F.log10(left / F.greatest(1 - F.col("share") / space, F.lit(1e-12))).alias("weight"))


def text_scores(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text): see ``document_scores``.

    Null and empty texts have the end token only. Without any text to learn from, all tokens are
    unknown. Texts without a doc_id are learnt from.
    """
    docs = docs.select("doc_id", "text", learns_from(F.col("doc_id")).alias("learn"))
    words = Words(stored(word_counts(docs), "word-counts"))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), words.tokens // PART_TOKENS)
    found = stored(counted(dealt(docs, words, parts), words, parts), "pair-counts")

    followers = found.where("share is not null")
    different = followers.agg(*(F.coalesce(F.sum(f"seen{c}"), F.lit(0)) for c in range(1, DISCOUNTED + 2))).first()
    factor = discounts(np.array(different, np.float64))
    unseen = (found.where("text is not null").select("before", "text", "times")
              .join(backoff_weights(followers, factor, words.space), "before")
              .groupBy("text").agg(F.sum(F.col("times") * F.col("weight")).alias("backoff")))

    def score(batches: Batches) -> Batches:
        for rows in groups_of(batches, "batch"):
            ids, lengths = next((np.frombuffer(r["docs"], np.int64), np.frombuffer(r["lengths"], np.int64))
                                for r in rows if r["docs"] is not None)
            unknown, word_log, pair_log = np.zeros((3, len(ids)))
            for row in rows:
                own = np.frombuffer(row["owner"], np.uint16)
                unknown[own] += np.frombuffer(row["unknown"], np.int32)
                word_log[own] += np.frombuffer(row["word_log"], np.float32)
                pair_log[own] += (np.frombuffer(row["pair_log"], np.float32)
                                  + np.frombuffer(row["few"], np.int32).reshape(-1, DISCOUNTED) @ np.log10(factor))
            # Every word comes before another token as often as it stands in a text, and the start as often as
            # the end. So the counts to divide by are those of the text's own tokens.
            yield pa.RecordBatch.from_arrays(
                [pa.array((rows[0]["batch"] << 16) + np.arange(len(ids))), pa.array(ids, mask=ids == NO_ID),
                 pa.array(lengths), pa.array(lengths - unknown.astype(np.int64)),
                 pa.array(word_log - lengths * np.log10(words.space)), pa.array(pair_log - word_log)],
                ["text", "doc_id", "n_tokens", "n_known", "base_score", "pair_score"])

    scores = (found.where("batch is not null").select(*(c.split()[0] for c in SUMS.split(", ")))
              .repartition("batch").sortWithinPartitions("batch").mapInArrow(
                  score, "text long, doc_id long, n_tokens long, n_known long, base_score double, pair_score double"))
    return scores.join(unseen, "text", "left").select(
        "doc_id", (~learns_from(F.col("doc_id"))).alias("held_out"), "n_tokens", "n_known",
        F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("pair_score") + F.coalesce("backoff", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every row of ``documents``, learnt from six sevenths of them.

    ``base_score`` is the log10 probability by single words with one added to each count, ``score``
    that of the pair model. ``n_known`` counts tokens that texts to learn from have, of which there
    are ``train_tokens``.
    """
    return text_scores(spark.read.parquet(f"{folder}/documents.parquet"))
