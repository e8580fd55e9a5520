"""Vectorised access to text columns inside Arrow tasks: bounded batches, word and shingle hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits; bytes of other characters count as letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def with_fields(frame: DataFrame, **kinds: str) -> T.StructType:
    """The schema of ``frame`` and further columns."""
    more = [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in kinds.items()]
    return T.StructType([*frame.schema.fields, *more])


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``limit`` bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    # A Python worker lives on for other tasks, which should find its memory free.
    pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins (one more entry than rows); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_ODD, _ODD_INVERSE):
        powers = np.full(size, base)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[begin, end)``; equal spans have equal hashes wherever they stand."""
    up, down = _powers(1 << int(data.size + 1).bit_length())
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:data.size], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes."""
    begins = np.arange(data.size - size + 1)
    return span_hashes(data, begins, begins + size)


def word_hashes(data: np.ndarray, starts: np.ndarray,
                separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z in lower case), and where each text's words begin in them."""
    if not data.size:
        return np.zeros(0, np.uint64), np.zeros(starts.size, np.int64)
    inside = ~separators[data]
    edge = np.zeros(data.size + 1, bool)
    edge[starts] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    begins, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    return span_hashes(_LOWER[data], begins, ends), np.searchsorted(begins, starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    counts = np.diff(starts)
    n_out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_starts = np.concatenate([[0], np.cumsum(n_out)])
    rolled = np.zeros(words.size, np.uint64)
    for k in range(size):
        shifted = np.zeros(words.size, np.uint64)
        shifted[:words.size - k] = words[k:]
        rolled = (rolled ^ shifted) * _ODD + np.uint64(k + 1)
        rolled ^= rolled >> np.uint64(29)
    position = np.arange(out_starts[-1]) - np.repeat(out_starts[:-1], n_out) + np.repeat(starts[:-1], n_out)
    out = mix(rolled[position]) if words.size else rolled
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.array([counts[row]], np.uint64)
        for word in words[starts[row]:starts[row + 1]]:
            value = mix(value * _ODD ^ word)
        out[out_starts[row]] = value[0]
    return out, out_starts
