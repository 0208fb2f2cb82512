"""Removal of passages that an earlier document, or the same one, already has.

Windows are judged level by level. First, short windows are looked up across the
corpus; only where one occurs again is it extended to twice its length and looked
up once more, until the final length is reached or no candidate is left. Of the
short windows inside a full one, the one with the least hash stands for it: equal
full windows have equal representatives on every level, so a fraction of all
windows is enough to find them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.bits import HashFilter, filter_size
from regiondex.llm.storage import stored
from regiondex.llm.words import U64, Words, column_words, doubled, signed, window_hashes

#: Rows without a doc_id come after all others.
LAST = 2**63 - 1


#: Windows of the first level have at least this many words.
SHORTEST = 5


def levels(length: int) -> list[int]:
    """Window lengths that double up to ``length``: 5, 10 and 20, or 25 and 50."""
    sizes = [length]
    while sizes[0] % 2 == 0 and sizes[0] // 2 >= SHORTEST:
        sizes.insert(0, sizes[0] // 2)
    return sizes


def _level_hashes(hashes: np.ndarray, sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """Hashes of all windows of each size, every one from those of the size before."""
    found = window_hashes(hashes, sizes[0])
    yield found
    for size in sizes[:-1]:
        found = doubled(found, size)
        yield found


def _least(values: np.ndarray, start: np.ndarray, count: int) -> np.ndarray:
    """The least of ``count`` consecutive values from each start on."""
    width = 1
    while width * 2 <= count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[start], values[start + count - width])


def _candidates(words: Words, sizes: Sequence[int], length: int,
                again: Sequence[HashFilter]) -> tuple[np.ndarray, np.ndarray]:
    """Start and representative, of the last of ``sizes``, of the windows of ``length`` words still in question.

    ``again`` holds the repeated representatives of the sizes before.
    """
    start = np.flatnonzero(words.left() >= length)
    least = np.zeros(0, dtype=U64)
    for size, hashes, known in zip(sizes, _level_hashes(words.hashes, sizes), [*again, None], strict=True):
        if not len(start):
            return start, np.zeros(0, dtype=U64)
        least = _least(hashes, start, length - size + 1)
        if known is not None:
            start = start[known.positions(least)]
    return start, least


def _owned(values: np.ndarray, at: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    """(hash, doc) of values that lie in ascending rows ``at``, each value of a row once."""
    order = np.lexsort((values, at))
    values, at = values[order], at[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (at[1:] != at[:-1])
    docs = ids.fill_null(LAST).to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(signed(values[new])), pa.array(docs[at[new]])], names=["hash", "doc"])


def repeated_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc, hashes): the windows of each document that a document of smaller doc_id has, too."""
    docs, sizes, again = docs.select("doc_id", "text"), levels(length), []

    def level(number: int) -> DataFrame:
        """(hash, doc) of the representatives of one level."""
        known = list(again)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, end, words in column_words(batch.column(1)):
                    start, least = _candidates(words, sizes[:number + 1], length, known)
                    at = np.searchsorted(words.offsets, start, side="right") - 1
                    new = np.ones(len(start), dtype=bool)
                    new[1:] = (least[1:] != least[:-1]) | (at[1:] != at[:-1])
                    yield _owned(least[new], at[new], batch.column(0).slice(row, end - row))

        return docs.mapInArrow(run, "hash long, doc long")

    def common(rows: DataFrame) -> DataFrame:
        """(hash, first) of the hashes that several documents have."""
        return (rows.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                .where("first < last").select("hash", "first"))

    for number in range(len(sizes) - 1):
        found = stored(common(level(number)).select("hash"), "repeated-hashes")
        count = found.count()
        if not count:
            return docs.sparkSession.createDataFrame([], "doc long, hashes array<long>")
        again.append(HashFilter.of(found, "hash", log2_bits=filter_size(count)))
    rows = stored(level(len(sizes) - 1), "windows")
    return (rows.join(common(rows), "hash").where("doc > first")
            .groupBy("doc").agg(F.collect_set("hash").alias("hashes")))


def _kept(words: Words, text: bytes, row: int, length: int, earlier: np.ndarray | None) -> tuple[int, int, bytes]:
    """Number of words, of removed words, and the kept words of one row."""
    own = words.hashes[words.offsets[row]:words.offsets[row + 1]]
    tokens = text.split()
    if len(own) < length:
        return len(own), 0, b" ".join(tokens)
    *_, full = _level_hashes(own, levels(length))
    again = np.ones(len(full), dtype=bool)
    again[np.unique(full, return_index=True)[1]] = False
    if earlier is not None:
        again |= np.isin(full, earlier)
    if not again.any():
        return len(own), 0, b" ".join(tokens)
    edges = np.zeros(len(own) + 1, dtype=np.int64)
    edges[:len(full)] += again
    edges[length:] -= again
    keep = np.cumsum(edges[:-1]) == 0
    return len(own), int((~keep).sum()), b" ".join(compress(tokens, keep.tolist()))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text).

    A word goes if a window of ``length`` words that covers it
    also starts earlier: in a document of smaller doc_id, or before it in the
    same text. Windows are judged on the input. ``text`` holds the kept words,
    joined by one space; null and empty texts give "". Rows that share a doc_id
    don't remove words from each other; rows without one come last. Other
    columns are ignored.
    """
    schema = "doc_id long, n_words long, n_removed long, text string"
    found = stored(repeated_windows(docs, length), "repeated")
    touched = HashFilter.of(found.select(F.xxhash64("doc").alias("h")), "h", log2_bits=filter_size(found.count()))
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("doc_id", F.lit(LAST))).alias("h"))

    def cleaned(batch: pa.RecordBatch, earlier: pa.Array | None) -> Iterator[pa.RecordBatch]:
        for row, end, words in column_words(batch.column("text")):
            out = []
            for r in range(end - row):
                a, b = words.offsets[r], words.offsets[r + 1]
                text = words.data[words.first[a]:words.last[b - 1]].tobytes() if b > a else b""
                hashes = earlier[row + r].values if earlier is not None else None
                out.append(_kept(words, text, r, length, None if hashes is None else hashes.to_numpy().view(U64)))
            n, removed, texts = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, end - row), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other = np.ones(batch.num_rows, dtype=bool)
            other[touched.positions(batch.column("h").to_numpy().view(U64))] = False
            yield from cleaned(batch.filter(pa.array(other)), None)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(touched.positions(batch.column("h").to_numpy().view(U64))))

    def against(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cleaned(batch, batch.column("hashes"))

    shared = keyed.mapInArrow(candidates, keyed.schema)
    shared = shared.join(found, F.coalesce("doc_id", F.lit(LAST)) == found.doc, "left")
    return keyed.mapInArrow(alone, schema).unionByName(
        shared.select("doc_id", "text", "hashes").mapInArrow(against, schema))


def remove_repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document once passages of 20 words seen earlier are gone, as a digest."""
    clean = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), length=20)
    return clean.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
