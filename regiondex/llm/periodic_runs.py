"""Stretches of text that repeat with a fixed period, found without comparing word by word.

How far two places of a text agree is answered from a sample of its suffixes.
The sampled places form a difference cover: from any two places, both reach
sampled ones after the same few words. Those words are compared directly; from
there the order of the sampled suffixes tells the rest, as the minimum over a range
of the lengths that neighbours in this order have in common.

A repetition of period p holds two places of the grid 0, p, 2p, ... next to each
other, so only neighbours of each grid are compared. All grids of a text of n words
have about n * log(n) places.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiondex.llm.words import Words, hash_words, text_slices

#: Any difference of two places modulo CYCLE is also one of two members of COVER.
CYCLE, COVER = 13, (0, 1, 3, 9)
#: Pairs of places that are compared at a time.
CHUNK = 1 << 18

RESULT = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def _steps() -> np.ndarray:
    """For residues (a, b): the fewest words after which both places are sampled."""
    return np.array([[next(d for d in range(CYCLE) if (a + d) % CYCLE in COVER and (b + d) % CYCLE in COVER)
                      for b in range(CYCLE)] for a in range(CYCLE)])


STEPS = _steps()


class Agreement:
    """Tells how many words agree from two places of the same row on."""

    def __init__(self, words: np.ndarray, left: np.ndarray) -> None:
        """``words`` are numbers from 1 on; ``left`` says how many words each row has from a word on."""
        self.left, self.n = left, len(words)
        self.words = np.concatenate([words, np.zeros(2 * CYCLE, dtype=np.int64)])
        cycles = self.n // CYCLE + 1
        self.sampled = (np.arange(cycles)[:, None] * CYCLE + np.array(COVER)).ravel()
        self.number = np.full(CYCLE, -1)
        self.number[list(COVER)] = np.arange(len(COVER))
        self._sort(int(left.max(initial=0)))

    def _sort(self, longest: int) -> None:
        """Order the sampled suffixes by their first ``longest`` words, and keep what neighbours share."""
        padded = np.concatenate([self.words, np.zeros(2 * CYCLE, dtype=np.int64)])
        bits = int(self.words.max(initial=1)).bit_length()
        keys = []
        for start in range(0, CYCLE, 63 // bits):
            key = np.zeros(len(self.sampled), dtype=np.int64)
            for k in range(start, min(CYCLE, start + 63 // bits)):
                key = (key << bits) | padded[np.minimum(self.sampled + k, len(padded) - 1)]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), dtype=bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(new)
        ranks, reach = [rank], 1  # rank k orders by CYCLE * 2**k words
        while reach * CYCLE < longest and rank.max() < len(rank) - 1:
            later = np.zeros_like(rank)
            later[:-reach * len(COVER)] = rank[reach * len(COVER):] + 1
            rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1]
            ranks.append(rank)
            reach *= 2
        order = np.argsort(rank, kind="stable")
        self.place = np.empty(len(order), dtype=np.int64)
        self.place[order] = np.arange(len(order))
        self.least = [self._shared(order, ranks)]
        while 2 ** len(self.least) <= len(order):
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _shared(self, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """For each sampled suffix in order, how many words it shares with the one before."""
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(order), dtype=np.int32)
        for k in range(len(ranks) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < len(order))
            same = inside[ranks[k][a[inside]] == ranks[k][b[inside]]]
            shared[same + 1] += CYCLE << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        rest = np.flatnonzero(np.maximum(a, b) < len(order))
        a, b = self.sampled[a[rest]], self.sampled[b[rest]]
        for k in range(CYCLE):
            same = (np.maximum(a, b) + k < self.n) & (self.words[np.minimum(a + k, self.n)] == self.words[np.minimum(b + k, self.n)])
            rest, a, b = rest[same], a[same], b[same]
            shared[rest + 1] += 1
        return shared

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and ``b`` on, where a < b lie in the same row."""
        most, steps = self.left[b], STEPS[a % CYCLE, b % CYCLE]
        found, going = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for k in range(CYCLE):
            here = going[steps[going] > k]
            differ = here[self.words[a[here] + k] != self.words[b[here] + k]]
            found[differ] = k
            steps[differ] = -1
            going = here[steps[here] > k]
            if not len(going):
                break
        far = np.flatnonzero((steps >= 0) & (steps < most))
        found[(steps >= 0) & (steps >= most)] = CYCLE
        one, two = (x[far] + steps[far] for x in (a, b))
        one, two = (self.place[x // CYCLE * len(COVER) + self.number[x % CYCLE]] for x in (one, two))
        low, high = np.minimum(one, two) + 1, np.maximum(one, two)
        level = np.frexp(high - low + 1)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[far[at]] = steps[far[at]] + np.minimum(self.least[k][low[at]], self.least[k][high[at] + 1 - (1 << k)])
        return np.minimum(found, most)


class Runs(NamedTuple):
    """Repetitions by their first word, the word after their last, and their period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _neighbours(words: np.ndarray, left: np.ndarray, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of grid neighbours with equal words, in chunks."""
    places, periods, n = [], [], 0
    for period in range(1, int(left.max(initial=0)) // times + 1):
        at = np.flatnonzero(words[:-period:period] == words[period::period]) * period
        at = at[left[at] > period]
        places.append(at)
        periods.append(np.full(len(at), period))
        n += len(at)
        if n >= CHUNK:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, n = [], [], 0
    if n:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: Words, least: int, times: int) -> Runs:
    """All longest stretches of rows with a period p and at least max(least, times * p) words."""
    left = words.left()
    found = [np.zeros((3, 0), dtype=np.int64)]
    if int(left.max(initial=0)) >= least:
        agree = Agreement(np.unique(words.hashes, return_inverse=True)[1] + 1, left)
        begin = np.repeat(words.offsets[:-1], np.diff(words.offsets))
        for at, period in _neighbours(words.hashes, left, times):
            # The first grid place of a run lies less than a period after its start.
            wanted = np.maximum(least, times * period)
            forward = agree(at, at + period)
            keep = forward > wanted - 2 * period
            at, period, wanted, forward = at[keep], period[keep], wanted[keep], forward[keep]
            before = np.flatnonzero(at - period >= begin[at])
            later = before[agree(at[before] - period[before], at[before]) >= period[before]]
            keep = np.ones(len(at), dtype=bool)
            keep[later] = False
            at, period, wanted, forward = at[keep], period[keep], wanted[keep], forward[keep]
            low, high = np.maximum(at - period + 1, begin[at]), at.copy()  # the start lies between
            while (low < high).any():
                middle = (low + high) // 2
                reached = agree(middle, middle + period) >= at - middle
                high = np.where(reached, middle, high)
                low = np.where(reached, low, np.minimum(middle + 1, high))
            end = at + period + forward
            long = end - low >= wanted
            found.append(np.stack([low[long], end[long], period[long]]))
    start, end, period = np.concatenate(found, axis=1)
    # A stretch also repeats with multiples of its period; the smallest one names it.
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    order = np.lexsort([period[first], start[first]])
    return Runs(start[first][order], end[first][order], period[first][order])


def _collapsed(words: Words, at: np.ndarray, runs: Runs) -> pa.Array:
    """The rows' words, joined by a space, without what follows the first period of a run."""
    n = len(words.hashes)
    covered = np.zeros(n + 1, dtype=np.int64)
    np.add.at(covered, runs.start + runs.period, 1)
    np.add.at(covered, runs.end, -1)
    kept = np.flatnonzero(np.cumsum(covered)[:n] == 0)
    row = np.searchsorted(words.offsets, kept, side="right")
    last = np.ones(len(kept), dtype=bool)
    last[:-1] = row[1:] != row[:-1]
    # Behind each kept word but a row's last there is white space, which becomes the joining space.
    text, edge = words.data.copy(), np.zeros(len(words.data) + 1, dtype=np.int8)
    text[words.last[kept[~last]]] = 0x20
    edge[words.first[kept]] += 1
    edge[words.last[kept] + ~last] -= 1
    taken = np.cumsum(edge, dtype=np.int8)[:-1] > 0
    ends = np.concatenate([[0], np.cumsum(taken)])[at]
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1,
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text[taken])])


def periodic_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """(doc_id, n_words, runs, text) of every row of ``docs`` (doc_id, text).

    A run is a stretch of words in which words a period apart are equal, which
    no neighbouring word continues, and which has at least ``least`` words and
    ``times`` its smallest period (``times`` is 2 or more). ``runs`` holds start,
    length and period by start, then period; words are counted from 0. ``text``
    joins the words by one space and leaves out those that a run repeats, so that one
    period of it stays. Null and empty texts have no words, no runs and an empty
    text. Repeated rows each get a row, a null doc_id stays null, and other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, at in text_slices(batch.column(1)):
                words = hash_words(data, at)
                runs = find_runs(words, least, times)
                owner = np.searchsorted(words.offsets, runs.start, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(runs.start - words.offsets[owner]), pa.array(runs.end - runs.start), pa.array(runs.period)],
                    names=["start", "length", "period"])
                ends = np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(words.offsets)),
                     pa.ListArray.from_arrays(pa.array(ends), spans), _collapsed(words, at, runs).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)


def run_report(found: DataFrame) -> DataFrame:
    """One line a document: how many runs, the one that repeats most often, and digests of runs and text."""
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("times"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))),
                                                    F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("top"),
                        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                        F.sha2("text", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
