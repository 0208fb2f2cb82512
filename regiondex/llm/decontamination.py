"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over consecutive words; the positions it leaves out may
differ. Each mask is hashed at every position of the benchmark items and of
the documents, equal hashes are joined, and around each hit the two texts are
laid side by side: a document leaks an item if most words of a stretch agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.bits import HashFilter, filter_size
from regiondex.llm.storage import stored
from regiondex.llm.words import U64, column_words, mix, powers, signed

#: 1: the word counts, 0: it may differ. Wherever 2 of 14 words, or 3 of 15 or 16, differ, one of these masks still fits.
MASKS = ("1101100111", "1110011011", "1011110101", "1001011111", "1111000111", "1111101001", "1010101111",
         "1110011101", "1000111111", "1011100111")
#: Items with fewer words have masks of their own length.
LONG_ITEM = 14
#: Words kept on either side of a hit to lay the texts side by side.
REACH = 64


def item_masks(n_words: int) -> Sequence[str]:
    """Masks of which one fits an item of this many words if four fifths of its words agree.

    A short item is cut into blocks, and each mask leaves out as many of them as
    words may differ.
    """
    if n_words >= LONG_ITEM:
        return MASKS
    differ = n_words // 5
    blocks = 2 * differ + 1
    return ["".join("0" if k * blocks // n_words in out else "1" for k in range(n_words))
            for out in combinations(range(blocks), differ)] if n_words else []


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the masked words at each position where the mask fits."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    total = np.full(n, int("1" + mask, 2), dtype=U64)
    for j, weight in enumerate(powers(len(mask), 0xCA5A826395121157)):
        if mask[j] == "1":
            total += hashes[j:j + n] * weight
    return mix(total)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in column_words(batch.column(1), lower=True):
            for r in range(end - row):
                own = words.hashes[words.offsets[r]:words.offsets[r + 1]]
                seeds = [np.zeros(0, dtype=U64), *(seed_hashes(own, mask) for mask in item_masks(len(own)))]
                at = np.concatenate([np.arange(len(x), dtype=np.int32) for x in seeds])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row + r, 1), pa.array([signed(own)], pa.list_(pa.int64())),
                     pa.array([signed(np.concatenate(seeds))], pa.list_(pa.int64())),
                     pa.array([at], pa.list_(pa.int32()))], names=["item_id", "item", "seeds", "at"])


def _agreement(batches: Iterator[pa.RecordBatch], stretch: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for region, item, shift in zip(batch.column("region"), batch.column("item"), batch.column("shift"), strict=True):
            region, item, shift = region.values.to_numpy(), item.values.to_numpy(), shift.as_py()
            a, b = max(0, shift), min(len(region), shift + len(item))
            equal = np.concatenate([[0], np.cumsum(region[a:b] == item[a - shift:b - shift])])
            size = min(stretch, len(item))
            best = int((equal[size:] - equal[:-size]).max()) if b - a >= size else 0
            out.append((int(equal[-1]), 100 * best >= percent * size))
        equal, keep = zip(*out, strict=True) if out else ((), ())
        found = batch.select(["doc_id", "item_id"]).append_column("n_equal", pa.array(equal, pa.int64()))
        yield found.filter(pa.array(keep, pa.bool_()))


def leaked_items(docs: DataFrame, benchmark: DataFrame, stretch: int = 16, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_equal): the benchmark items that each document contains.

    docs has doc_id and text, benchmark has item_id and text; other columns are
    ignored. A document contains an item if, with the texts aligned at a seed
    hit, ``percent`` of some ``stretch`` consecutive words agree (of the whole
    item, if shorter), A-Z lower-cased. n_equal counts the words that agree
    within ``REACH`` words of the hits. The seeds find all such items at the
    default stretch and percentage. Null and empty texts have no hits. Rows without a doc_id or item_id aren't reported.
    """
    items = stored(benchmark.where("item_id is not null").select("item_id", "text").mapInArrow(
        _item_seeds, "item_id long, item array<long>, seeds array<long>, at array<int>"), "items")
    seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "at")).alias("s")).select(
        F.col("s.seeds").alias("hash"), "item_id", F.col("s.at").alias("item_at"))
    # Each word of a document is looked up once for every mask, so the filter must be sparse: 512 bits or more a seed.
    known = HashFilter.of(seeds, "hash", log2_bits=filter_size(16 * seeds.count()))
    lengths = items.select(F.least(F.size("item"), F.lit(LONG_ITEM)).alias("n")).distinct().collect()
    masks = [mask for r in sorted(lengths) for mask in item_masks(r.n)]
    span = max(map(len, masks), default=0)

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, _, words in column_words(batch.column(1), lower=True):
                left = words.left()
                hits = [np.zeros((2, 0), dtype=np.int64)]
                for mask in masks:
                    hashes = seed_hashes(words.hashes, mask)
                    at = known.positions(hashes)
                    at = at[left[at] >= len(mask)]
                    if "0" not in mask:
                        # Each of these hits is a whole item, so the first one in a row tells all.
                        owner = np.searchsorted(words.offsets, at, side="right") - 1
                        at = at[np.unique(np.stack([owner, signed(hashes[at])]), axis=1, return_index=True)[1]]
                    hits.append(np.stack([at, signed(hashes[at])]))
                at, hashes = np.concatenate(hits, axis=1)
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order]
                owner = np.searchsorted(words.offsets, at, side="right") - 1
                breaks = np.flatnonzero((np.diff(at) > REACH) | (np.diff(owner) > 0)) + 1
                for a, b in zip([0, *breaks], [*breaks, len(at)], strict=True):
                    if a < b:
                        r = owner[a]
                        start = max(int(at[a]) - REACH, int(words.offsets[r]))
                        end = min(int(at[b - 1]) + span + REACH, int(words.offsets[r + 1]))
                        out.append((row + r, start - int(words.offsets[r]), signed(words.hashes[start:end]),
                                    hashes[a:b], (at[a:b] - start).astype(np.int32)))
            rows, first, region, seeds, places = zip(*out, strict=True) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(first, pa.int64()),
                 pa.array(region, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64())),
                 pa.array(places, pa.list_(pa.int32()))], names=["doc_id", "first", "region", "seeds", "at"])

    found = stored(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        regions, "doc_id long, first long, region array<long>, seeds array<long>, at array<int>"), "regions")
    hits = found.select("doc_id", "first", F.explode(F.arrays_zip("seeds", "at")).alias("s")).select(
        "doc_id", "first", F.col("s.seeds").alias("hash"), F.col("s.at").alias("doc_at"))
    aligned = (hits.join(seeds, "hash")
               .select("doc_id", "first", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct())
    side_by_side = (aligned.join(found.select("doc_id", "first", "region"), ["doc_id", "first"])
                    .join(items.select("item_id", "item"), "item_id").select("doc_id", "item_id", "region", "item", "shift"))
    return (side_by_side.mapInArrow(lambda batches: _agreement(batches, stretch, percent),
                                    "doc_id long, item_id long, n_equal long")
            .groupBy("doc_id", "item_id").agg(F.max("n_equal").alias("n_equal")))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows without a doc_id stay."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains benchmark items, with those items."""
    found = leaked_items(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                                       F.max("n_equal").alias("n_equal"))
