"""A membership filter of bounded size over 64-bit hashes.

Spark builds the bitmap; only its bits reach the driver, 2**``log2_bits`` of them
however many hashes there are. A filter says "no" only when a hash is
surely absent: a fuller filter lets more rows through to the exact join that
follows it, but loses none.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITMAP = 32768  # bits of one bitmap_construct_agg result


def filter_size(count: int, largest: int = 30) -> int:
    """log2_bits for ``count`` hashes: 32 bits or more for each, up to 2**largest (128 MB)."""
    return min(largest, max(20, (32 * count).bit_length()))


class HashFilter:
    """Bits of the hashes in one DataFrame column; two bits for each hash."""

    def __init__(self, bits: np.ndarray, log2_bits: int) -> None:
        self.bits, self.log2_bits = bits, log2_bits

    @classmethod
    def of(cls, hashes: DataFrame, column: str, log2_bits: int) -> HashFilter:
        """log2_bits: 2**25 bits are 4 MB on the driver and in each Python worker."""
        mask = (1 << log2_bits) - 1
        slots = hashes.select(F.explode(F.array(
            F.col(column).bitwiseAND(mask),
            F.shiftrightunsigned(column, 64 - log2_bits))).alias("slot"))
        parts = (slots.groupBy(F.shiftright("slot", 15).alias("part"))
                 .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(_BITMAP - 1)).alias("bits")))
        bits = np.zeros((1 << log2_bits) // 8, dtype=np.uint8)
        for part, found in parts.toLocalIterator():
            bits[part * _BITMAP // 8:(part + 1) * _BITMAP // 8] = np.frombuffer(bytes(found), dtype=np.uint8)
        return cls(bits, log2_bits)

    def _has(self, slot: np.ndarray) -> np.ndarray:
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of the hashes that may be members."""
        found = np.flatnonzero(self._has(hashes & np.uint64((1 << self.log2_bits) - 1)))
        return found[self._has(hashes[found] >> np.uint64(64 - self.log2_bits))]
