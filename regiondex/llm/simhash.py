"""Near-duplicate documents by SimHash fingerprints, looked up in BK-trees.

Equal fingerprints count as one. Two fingerprints that differ in at most
``radius`` bits agree in whole blocks of bits, so fingerprints are dealt into
shards by the blocks they may share, and each shard is a BK-tree: a node's
children hang on edges named by their distance to it, and a search for distance r
only follows the edges whose name differs by at most r from the node's own distance.

The trees of a shard have a bounded size. Large shards have several, each of which
is sent to the tasks that hold the shard's fingerprints. A task returns a
spanning forest of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.components import connected_components
from regiondex.llm.storage import cut, stored

#: Fingerprints of a tree at most, and those of an ordinary shard on average.
TREE, SHARD = 4096, 256
#: Pairs of a search that are compared at a time, and shingles hashed at a time.
CHUNK = 1 << 17
#: XXH64 seed of the shingle hashes.
SEED = 42

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, size: int) -> int:
    """The bits that more than half of the hashes of all ``size``-word shingles have; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()  # at the bytes 0x20 and 0x09 to 0x0D
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size)), strict=False))
    counts, n = np.zeros(64, dtype=np.int64), len(words) - size + 1
    for start in range(0, n, CHUNK):
        part = min(CHUNK, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, part)), dtype="<u8", count=part)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, print): the fingerprint of each row's whole text as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), size) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def block_masks(radius: int, shared: int) -> list[int]:
    """Masks of which one at least has equal bits in any two fingerprints within ``radius``.

    Of radius + shared blocks, differing bits touch ``radius`` at most.
    """
    edges = np.linspace(0, 64, radius + shared + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


class Trees:
    """BK-trees, one for each shard, built and searched level by level."""

    def __init__(self, prints: np.ndarray, shards: np.ndarray) -> None:
        self.prints = prints
        self.shards, first = np.unique(shards, return_index=True)
        self.roots = first
        parents, edges, children = [], [], []
        group, rest = np.searchsorted(self.shards, shards), np.arange(len(prints))
        while len(rest):
            # The first of each group is its node; the others go on along their distance to it.
            _, first, inverse = np.unique(group, return_index=True, return_inverse=True)
            node = rest[first][inverse]
            distance = np.bitwise_count(prints[rest] ^ prints[node]).astype(np.int64)
            below = node != rest
            group, rest = (node * 128 + distance)[below], rest[below]
            _, first = np.unique(group, return_index=True)
            parents.append(group[first] // 128)
            edges.append(group[first] % 128)
            children.append(rest[first])
        names = np.concatenate(parents) * 128 + np.concatenate(edges)
        order = np.argsort(names)
        self.names, self.children = names[order], np.concatenate(children)[order]

    def near(self, prints: np.ndarray, shards: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(i, node) of all ``prints`` and nodes of the same shard within ``radius``."""
        at = np.searchsorted(self.shards, shards)
        there = np.flatnonzero(self.shards[np.minimum(at, len(self.shards) - 1)] == shards)
        open_pairs = [(there, self.roots[at[there]])]
        while open_pairs:
            query, node = open_pairs.pop()
            if len(query) > CHUNK:
                open_pairs.append((query[CHUNK:], node[CHUNK:]))
                query, node = query[:CHUNK], node[:CHUNK]
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            yield query[hit], node[hit]
            low = np.searchsorted(self.names, node * 128 + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.names, node * 128 + distance + radius, side="right") - low
            if count.any():
                begin = np.repeat(low - np.cumsum(count) + count, count)
                open_pairs.append((np.repeat(query, count), self.children[begin + np.arange(len(begin))]))


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (each item's smallest group member) after the groups of ``a`` and ``b`` are joined."""
    while True:
        x, y = label[a], label[b]
        differ = np.flatnonzero(x != y)
        if not len(differ):
            return label
        np.minimum.at(label, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
        while (label[label] != label).any():
            label = label[label]


def linked_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the docs of ``prints`` (print, doc) as all pairs within ``radius`` do."""
    total, shared = prints.count(), 1
    while total > SHARD * 2 ** (64 * shared // (radius + shared)):
        shared += 1
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius, shared)]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])
    rows = prints.select("print", "doc", F.explode(keys).alias("shard"))
    large = (rows.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > TREE)
             .select("shard", F.ceil(F.col("n") / TREE).cast("int").alias("trees")))
    trees = F.coalesce("trees", F.lit(1))
    rows = (rows.join(large, "shard", "left")
            .withColumn("own", F.pmod(F.xxhash64("print", F.lit(1)), trees).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), trees - 1)))
            .select("shard", "print", "doc", "own", F.least("own", "other").alias("tree"), F.greatest("own", "other").alias("asked"),
                    F.pmod("shard", F.lit(1 + total * len(masks) // TREE)).alias("bin")))

    def run(table: pa.Table) -> pa.Table:
        shard, doc = table["shard"].to_numpy(), table["doc"].to_numpy()
        value, own = table["print"].to_numpy().view(np.uint64), table["own"].to_numpy()
        inside = np.flatnonzero(own == table["tree"][0].as_py())
        asking = np.flatnonzero(own == table["asked"][0].as_py())
        label = np.arange(len(doc))
        if len(inside) and len(asking):
            for query, node in Trees(value[inside], shard[inside]).near(value[asking], shard[asking], radius):
                label = joined(label, asking[query], inside[node])
        member = np.flatnonzero(label != np.arange(len(doc)))
        return pa.table({"a": doc[label[member]], "b": doc[member]})

    return rows.groupBy("bin", "tree", "asked").applyInArrow(run, "a long, b long").where("a != b").distinct()


def similar_fingerprints(docs: DataFrame, size: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    A-Z are lower-cased. A document is all its ``size``-word shingles, repeats
    included; one with fewer words is its whole word sequence. Fingerprints link
    where at most ``radius`` bits differ, and component_id is the smallest doc_id
    that links reach. Null, empty and blank texts have the fingerprint zero, which
    links like any other. Rows that share a doc_id are linked by their texts alone.
    A row whose doc_id is null links nothing and has no component. Other columns
    are ignored.
    """
    rows = stored(fingerprints(docs, size), "fingerprints")
    prints = cut(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc")))
    groups = connected_components(linked_prints(prints, radius))
    found = (prints.join(groups, prints.doc == groups.node, "left")
             .select("print", F.coalesce("component", "doc").alias("component")))
    return (rows.join(found, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    return similar_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
