"""Word and window hashes of Arrow text columns, computed for many rows at once.

A word is a run of bytes other than the space and the characters 0x09 to
0x0D. Equal words, and equal windows of words, have equal 64-bit hashes in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Rows are hashed together up to this many bytes of text, which bounds memory.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

U64 = np.uint64
_BYTE_CODE = np.random.default_rng(20200201).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]
_STEP = 0x9E3779B97F4A7C15


def powers(n: int, base: int = _STEP) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


class Words(NamedTuple):
    """The words of consecutive rows."""

    hashes: np.ndarray  # one per word
    offsets: np.ndarray  # row r has the words offsets[r] to offsets[r + 1]
    first: np.ndarray  # byte where each word starts in ``data``
    last: np.ndarray  # byte after each word
    data: np.ndarray  # the rows' bytes

    def left(self) -> np.ndarray:
        """For each word, how many words its row has from there on."""
        n = np.diff(self.offsets)
        return np.repeat(self.offsets[1:], n) - np.arange(len(self.hashes))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, byte offsets) of runs of rows; null is empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, raw[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def hash_words(data: np.ndarray, at: np.ndarray, lower: bool = False) -> Words:
    """The words of the rows that lie at byte offsets ``at``; ``lower`` folds A-Z."""
    space = IS_SPACE[data]
    inside = ~space
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if not len(first):
        return Words(np.zeros(0, dtype=U64), np.zeros(len(at), dtype=np.int64), first, last, data)
    sizes = last - first
    begin = np.cumsum(sizes) - sizes
    place = np.arange(begin[-1] + sizes[-1]) - np.repeat(begin, sizes)
    longest = int(sizes.max())
    weight = _POWERS if longest <= len(_POWERS) else powers(longest)
    codes = (_LOWER_CODE if lower else _BYTE_CODE)[data[inside]]
    codes *= weight[place]
    return Words(mix(np.add.reduceat(codes, begin)), np.searchsorted(first, at), first, last, data)


def column_words(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, words) of runs of rows."""
    for row, end, data, at in text_slices(column):
        yield row, end, hash_words(data, at, lower)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each ``length`` consecutive words, also those that cross rows."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    total = hashes[:n] * U64(length * 2 + 1)
    weight = powers(length + 1)
    for j in range(1, length):
        total += hashes[j:j + n] * weight[j]
    return mix(total)


def doubled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of windows twice as long, from those of ``length`` words."""
    n = len(hashes) - length
    return mix(hashes[:n] * U64(3) + hashes[length:] * U64(_STEP)) if n > 0 else np.zeros(0, dtype=U64)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)
