"""A Bloom filter of bounded size over 64-bit hashes, built by Spark and read inside Arrow tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Beyond this size (64 MiB) the filter lets more values pass; it never misses one.
MOST_BITS = 1 << 29


def shared_filter(tokens: DataFrame) -> np.ndarray:
    """The filter of all values in ``tokens(token)``, with 16 bits or more for each up to ``MOST_BITS`` in all."""
    bits = min(MOST_BITS, max(1 << 16, 1 << int(16 * tokens.count()).bit_length()))
    places = tokens.select(F.explode(F.array(*[F.shiftrightunsigned("token", shift).bitwiseAND(bits - 1) + 1
                                               for shift in (0, 32)])).alias("place"))
    filled = np.zeros(bits // 8, np.uint8)
    for bucket, bitmap in (places.groupBy(F.bitmap_bucket_number("place"))
                           .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).toLocalIterator()):
        part = np.frombuffer(bitmap, np.uint8)
        filled[(bucket - 1) * part.size:bucket * part.size] = part[:filled.size]
    return filled


def in_filter(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter."""
    found = np.ones(hashes.size, bool)
    for shift in (0, 32):
        place = (hashes >> np.uint64(shift)) & np.uint64(filled.size * 8 - 1)
        found &= (filled[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1) > 0
    return found
