"""Words of whole text batches as 64-bit hashes, computed on the bytes of Arrow columns.

A to Z are lower-cased. White space is ASCII, so bytes of UTF-8 can be looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random value for each byte, the same for both cases of a letter and 0 for white space.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2 ** 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[SPACE] = 0
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; no two values meet."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray, most: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about ``most`` bytes: first row, bytes, row boundaries.

    Nulls are empty. A longer text makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8) if len(column) else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
        yield row, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end


def word_hashes(data: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and where each text's words begin and end in them.

    ``values`` holds a random value for each byte, the same for bytes that count as equal.
    """
    inside = ~SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    starts[borders] = inside[borders]
    at = np.flatnonzero(starts)
    bounds = np.searchsorted(at, ends)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(lengths.max(), STEP, np.uint64))
    return mixed_bits(np.add.reduceat(values[data[at[0]:]] * powers[place], at - at[0])), bounds
