"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of word shingles. Each set gets two small collections of
MinHash values; every pair of one value from the first and one from the second
collection is a table key, so 2 * ``side`` values give ``side ** 2`` tables.
Documents that share a key are candidates, and the full sets decide.

Equal sets count as one until the end. Each document is first compared with the
leader of one of its buckets, which joins most near copies. Where a bucket still
holds several groups, few open pairs are compared one by one; for many, the
documents are dealt into blocks, and each pair of blocks is compared as one
product of 0/1 matrices that returns only a spanning forest of its links. No pair of a bucket that could join two groups is left
out, and no table ever holds all pairs of a large bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.bits import HashFilter, filter_size
from regiondex.llm.components import connected_components
from regiondex.llm.storage import cut, stored
from regiondex.llm.words import U64, Words, column_words, mix, signed

#: MinHash values that make up one value of a collection.
ROWS = 2
#: Buckets with at most this many open pairs a document are compared pair by pair.
OPEN_PAIRS = 8
#: Documents in a block, and shingles that a block's matrix holds at a time.
BLOCK, COLUMNS = 1024, 4096


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles of consecutive rows, and each row's offsets.

    A row of fewer words has one shingle, its whole word sequence.
    """
    left, n = words.left(), len(words.hashes)
    total = np.minimum(left, size).astype(U64) * U64(0xD6E8FEB86659FD93)
    weight = U64(1)
    for j in range(size):
        there = left > j
        total[there] += words.hashes[np.flatnonzero(there) + j] * weight
        weight = U64((int(weight) * 0xCA5A826395121157) % 2**64)
    starts = np.zeros(n, dtype=bool)
    starts[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    keep = (left >= size) | starts
    counts = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), counts[words.offsets]


def _collections(shingles: np.ndarray, offsets: np.ndarray, side: int) -> np.ndarray:
    """For each row with shingles, 2 * ``side`` values of ``ROWS`` MinHash values each."""
    begin = offsets[:-1][np.diff(offsets) > 0]
    keys = np.random.default_rng(7).integers(1, 2**63, (2 * side * ROWS, 2), dtype=U64)
    out = np.zeros((len(begin), 2 * side), dtype=U64)
    for c in range(2 * side):
        for salt, factor in keys[c * ROWS:(c + 1) * ROWS]:
            least = np.minimum.reduceat((shingles ^ salt) * (factor * U64(2) + U64(1)), begin)
            out[:, c] = mix(out[:, c] * U64(31) + least)
    return out


def signatures(docs: DataFrame, size: int = 5, side: int = 10) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands): a fingerprint of the set and its collections.

    ``bands`` is null where a document has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in column_words(batch.column(1), lower=True):
                shingles, at = shingle_sets(words, size)
                n = np.zeros(end - row, dtype=np.int64)
                prints = np.zeros((2, end - row), dtype=U64)
                for r in np.flatnonzero(np.diff(at)):
                    own = np.unique(shingles[at[r]:at[r + 1]])
                    n[r] = len(own)
                    prints[:, r] = own.sum(dtype=U64), mix(own).sum(dtype=U64)
                full = n > 0
                values = _collections(shingles, at, side) if full.any() else np.zeros((0, 2 * side), dtype=U64)
                ends = np.concatenate([[0], np.cumsum(full) * 2 * side]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(values.ravel())),
                                                 mask=pa.array(~full))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(n), pa.array(signed(prints[0])),
                     pa.array(signed(prints[1])), bands],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _shared(rows: DataFrame) -> DataFrame:
    """The rows (key, doc) whose key more than one document has."""
    common = rows.groupBy("key").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi")).where("lo < hi")
    return rows.join(common.select("key"), "key", "left_semi")


def buckets(sets: DataFrame, side: int) -> DataFrame:
    """(key, doc) of the table keys that several sets share.

    A pair of values can only be shared if both values are, so keys are formed
    from shared values alone.
    """
    values = sets.select("doc", F.posexplode("bands").alias("i", "value"))
    values = _shared(values.select(F.xxhash64("i", "value").alias("key"), "doc", "i"))
    first = F.collect_list(F.when(F.col("i") < side, F.col("key")))
    second = F.collect_list(F.when(F.col("i") >= side, F.col("key")))
    pairs = values.groupBy("doc").agg(first.alias("a"), second.alias("b"))
    pairs = pairs.select("doc", "b", F.explode("a").alias("a")).select("doc", "a", F.explode("b").alias("b"))
    return _shared(pairs.select(F.xxhash64("a", "b").alias("key"), "doc"))


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(doc, shingles) of the wanted documents; shingles as sorted 64-bit values."""
    wanted = wanted.select(F.col("doc"), F.xxhash64("doc").alias("h"))
    maybe = HashFilter.of(wanted, "h", log2_bits=filter_size(wanted.count()))
    chosen = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("h")).where("doc_id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = maybe.positions(batch.column(2).to_numpy().view(U64))
            batch = batch.take(pa.array(found))
            for row, end, words in column_words(batch.column(1), lower=True):
                shingles, at = shingle_sets(words, size)
                own = [np.unique(shingles[a:b]).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(own, pa.binary())], names=["doc", "shingles"])

    return chosen.mapInArrow(run, "doc long, shingles binary").join(wanted.select("doc"), "doc", "left_semi")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= threshold * union of their full sets."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), dtype=U64), np.frombuffer(y.as_buffer(), dtype=U64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= threshold * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _forest(sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect what the similar pairs of ``sets`` connect, at most one a set."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts > 1
    place = np.cumsum(several) - 1
    keep = several[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes - common
    near = 100 * common.astype(np.int64) >= threshold * union.astype(np.int64)
    links, new = [], np.ones(len(sets), dtype=bool)
    for root in range(len(sets)):
        if not new[root]:
            continue
        new[root] = False
        front = np.array([root])
        while len(front):
            reached = np.flatnonzero(near[front].any(axis=0) & new)
            new[reached] = False
            links += [(root, int(x)) for x in reached]
            front = reached
    return links


def _block_links(rows: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) among the documents that large buckets (key, doc) bring together."""
    hubs = rows.groupBy("key").agg(F.min("doc").alias("a"))
    together = connected_components(rows.join(hubs, "key").select("a", F.col("doc").alias("b")))
    together = cut(together)
    count = together.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (together.join(count, "component").withColumn("own", own)
             .select("component", F.col("node").alias("doc"), "own",
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("component", "doc", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def run(table: pa.Table) -> pa.Table:
        docs = table.column("doc").to_numpy()
        found = _forest([np.frombuffer(x.as_buffer(), dtype=U64) for x in table.column("shingles")], threshold)
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": docs[ends[:, 0]], "b": docs[ends[:, 1]]})

    return (dealt.join(sets, "doc").groupBy("component", "i", "j")
            .applyInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80, side: int = 10) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``size``-word shingles, with
    A-Z lower-cased, have a similarity of ``threshold`` percent or more;
    component_id is the smallest doc_id that links reach. Other columns are
    ignored. Documents without words (null, empty, white space) are linked
    with nothing. Rows that share a doc_id each get a row and count as one
    document, linked to what any of its texts is linked to. A row whose doc_id
    is null has no component and is kept.
    """
    prints = stored(signatures(docs, size, side), "signatures")
    named = prints.where("doc_id is not null and n_shingles > 0")
    sets = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    copies = (named.select("set_a", "set_b", "doc_id").join(sets.select("set_a", "set_b", "doc"), ["set_a", "set_b"])
              .where("doc_id > doc").select(F.col("doc").alias("a"), F.col("doc_id").alias("b")))
    shared = cut(buckets(sets, side))
    full = stored(_full_sets(docs, shared.select("doc").distinct(), size), "shingles")

    links = cut(_confirmed(_led(shared), full, threshold))
    groups = connected_components(links)
    grouped = (shared.join(groups, shared.doc == groups.node, "left")
               .select("key", "doc", F.coalesce("component", "doc").alias("group")))
    few, many = _open_buckets(grouped)
    links = links.unionByName(_confirmed(_pairs(few).distinct(), full, threshold))
    if not many.isEmpty():
        links = links.unionByName(_block_links(many.select("key", "doc"), full, threshold))

    found = connected_components(links.unionByName(copies))
    return (prints.join(found, prints.doc_id == found.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _open_buckets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows (key, doc, group) of buckets with several groups: those with few open pairs, and the others."""
    # Of n documents in groups of c, (n**2 - sum of c**2) / 2 pairs lie between groups.
    load = (rows.groupBy("key", "group").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count("*").alias("groups"))
            .where("groups > 1")
            .select("key", (F.col("all") * F.col("all") - F.col("within") <= 2 * OPEN_PAIRS * F.col("all")).alias("few")))
    rows = cut(rows.join(load, "key"))
    return rows.where("few").drop("few"), rows.where("not few").drop("few")


def _led(rows: DataFrame) -> DataFrame:
    """One pair (a, b) for each document: with the bucket leader that it shares most buckets with."""
    rank = F.struct(F.xxhash64("doc").alias("r"), F.col("doc").alias("doc"))
    leaders = rows.groupBy("key").agg(F.min(rank)["doc"].alias("leader"))
    shared = rows.join(leaders, "key").where("doc != leader").groupBy("doc", "leader").agg(F.count("*").alias("n"))
    best = shared.groupBy("doc").agg(F.max(F.struct("n", "leader"))["leader"].alias("leader"))
    return best.select(F.least("leader", "doc").alias("a"), F.greatest("leader", "doc").alias("b"))


def _pairs(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents of the same bucket and different groups."""
    other = rows.select("key", F.col("doc").alias("b"), F.col("group").alias("other"))
    return rows.join(other, "key").where("doc < b and group != other").select(F.col("doc").alias("a"), "b")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=3, threshold=85)
