"""SentencePiece encoding and decoding with one pass of an Aho-Corasick automaton.

The automaton finds every piece that ends at a position, following its output links from the
longest to the shorter ones; the best way to reach each position is settled as the pass goes on.

Unigram models take the piece with the best total score. Models trained by merging pairs rank
pieces by when they were merged, and there the sum of scores would give other ids than such models
expect. For them the one piece is taken that merging would leave behind the piece before it, which
can be told from these two pieces alone. Either way ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

BLANK = "▁"  # stands for a space in pieces
NORMAL, UNKNOWN, USER, BYTE = 1, 2, 4, 6
MERGED = 2  # model type


class PieceCoder:
    """Encodes and decodes with one model file, given as bytes.

    Texts must need no normalising but the blank before the text and blanks for spaces. A
    ``\\u2581`` that a text itself holds reads as a space afterwards; all else comes back exactly
    if the model has byte pieces. Results are remembered for ``remember`` words and pairs.
    """

    def __init__(self, model: bytes, remember: int = 1 << 18):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or proto.trainer_spec.treat_whitespace_as_suffix
                or any(p.type == USER or re.search(f"[^{BLANK}]{BLANK}", p.piece) for p in proto.pieces)):
            raise ValueError("the model needs normalising or has pieces that span words")
        self.prefix = BLANK if rules.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        self.spelling = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                         else p.piece.replace(BLANK, " ").encode() if p.type == NORMAL
                         else " ⁇ ".encode() if p.type == UNKNOWN else b"" for p in proto.pieces]
        merged = proto.trainer_spec.model_type == MERGED
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            if not merged or self._merge(piece) == [piece]:  # others are never left by merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # No piece crosses the end of a word or a control character that no piece has.
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.scores))
        self.units = re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+" + f"|[{alone}]" * bool(alone)).findall
        self.fits = lru_cache(remember)(self._fits)
        self.unit_ids = lru_cache(remember)(self._merged_ids if merged else self._best_ids)

    def _merge(self, text: str) -> list[str]:
        """Join the neighbours that make the best piece, the leftmost first, until none do."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves the border between two pieces."""
        return self._merge(before + piece) == [before, piece]

    def _ids_of(self, pieces: list[str]) -> tuple[int, ...]:
        out = []
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out += [self.bytes[b] for b in piece.encode()]
            elif not out or out[-1] != self.unknown:  # neighbours that are unknown make one
                out.append(self.unknown)
        return tuple(out)

    def _back(self, last: list[str], end: int) -> tuple[int, ...]:
        pieces = []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return self._ids_of(pieces[::-1])

    def _merged_ids(self, unit: str) -> tuple[int, ...]:
        last = [""] + list(unit)  # the last piece of the text up to each position; unknown: the character
        settled, fits = -1, self.fits
        for end, piece in self.automaton.iter(unit):
            if end != settled:
                start = end + 1 - len(piece)
                if not start or fits(last[start], piece):
                    last[end + 1], settled = piece, end
        return self._back(last, len(unit))

    def _best_ids(self, unit: str) -> tuple[int, ...]:
        last, best, done = [""] + list(unit), [0.0] + [-np.inf] * len(unit), 0

        def reach(to: int) -> None:
            """Positions that no piece ends at are reached by an unknown character."""
            for k in range(done + 1, to + 1):
                if unit[k - 1] not in self.scores and best[k - 1] + self.unknown_score > best[k]:
                    best[k], last[k] = best[k - 1] + self.unknown_score, unit[k - 1]

        for end, piece in self.automaton.iter(unit):
            if end > done:
                reach(end)
                done = end
            score = best[end + 1 - len(piece)] + self.scores[piece]
            if score > best[end + 1]:
                best[end + 1], last[end + 1] = score, piece
        reach(len(unit))
        return self._back(last, len(unit))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        return list(chain.from_iterable(map(self.unit_ids, self.units(self.prefix + text.replace(" ", BLANK)))))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(1)
def coder_of(model: bytes) -> PieceCoder:
    """One coder for all batches that a worker gets."""
    return PieceCoder(model)


def read_model(spark: SparkSession, path: str | None) -> bytes:
    """A model file; by default the 32k merged pieces in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_pieces, pieces and round_trip for every row of ``docs`` (doc_id, text).

    ``round_trip`` says whether decoding the pieces gives the text again. Null and empty texts have
    no pieces.
    """
    # A model is a file of fixed size, up to a few MB.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids, ends, same = [], [0], []
                for text in part["text"].fill_null("").to_pylist():
                    own = coder.encode(text)
                    same.append(coder.decode(own) == text)
                    ids.append(np.array(own, np.int32))
                    ends.append(ends[-1] + len(own))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                     pa.array(same)], ["doc_id", "n_pieces", "pieces", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_pieces long, pieces array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every row of ``documents``."""
    return encoded(spark.read.parquet(f"{folder}/documents.parquet"), read_model(spark, model))
