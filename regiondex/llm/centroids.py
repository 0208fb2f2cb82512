"""Centroid clustering (k-means) that skips most distance computations.

Each vector keeps its cluster and a lower bound on the distance to every other
centroid. When the centroids move, the bound of a whole cluster is loosened at
once: the cluster lies in a sphere, and in the plane through the sphere's centre
and the old and new place of another centroid, that centroid can come closer to
the sphere's points by no more than its drift times a cosine. This is less than the
full drift, and even negative for centroids that move away. Only vectors whose own
centroid is not surely nearer than the loosened bound are compared with all centroids.

Vectors are whole numbers and all distances exact, so the result does not depend
on partitions or on which vectors were skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiondex.llm.storage import new_folder, written
from regiondex.sources.folders import remove_own

#: Components beyond this size are set to it; squared distances then fit a 64-bit integer.
LARGEST = 1 << 27
#: Room for rounding when bounds are compared.
SLACK = 1e-6

STATE = "vec_id long, vector array<int>, cluster int, distance long, other double"


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of the vectors that are complete and finite."""
    known = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-LARGEST / scale), F.least(
        F.lit(LARGEST / scale), x.cast("double"))) * scale).cast("int"))
    return vectors.where((F.size("embedding") == components) & known).select("vec_id", limited.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, salt: str) -> np.ndarray:
    """The vectors with the ``k`` smallest hashes of ``salt``:vec_id, in that order."""
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").orderBy(order, "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    most = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * vectors.shape[1] * most * most < 2**53:  # floating-point products and sums are exact
        x, c = vectors.astype(float), centroids.astype(float)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def nearer_by(centres: np.ndarray, radii: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """For each cluster, by how much any other centroid can have come nearer to one of its vectors.

    Cluster a lies within ``radii[a]`` of ``centres[a]``; centroid j moves from
    ``centres[j]`` to ``moved[j]``. Seen from the moving centroid, the sphere spans
    an angle of at most ``span`` around its centre, and the direction to that centre
    turns away from the movement only. So no vector is approached at a smaller
    angle than at the start less ``span``.
    """
    centres, drift = centres.astype(float), (moved - centres).astype(float)
    length = np.sqrt((drift**2).sum(axis=1))
    unit = drift / np.where(length > 0, length, 1)[:, None]
    there = centres[:, None] - centres[None]  # from j to the centre of a
    along = (there * unit[None]).sum(axis=2)
    start = np.sqrt((there**2).sum(axis=2))
    closest = np.sqrt(((there - np.clip(along, 0, length)[:, :, None] * unit[None])**2).sum(axis=2))
    outside = closest > radii[:, None]
    span = np.arcsin(np.where(outside, radii[:, None] / np.where(outside, closest, 1), 1))
    angle = np.arccos(np.clip(along / np.where(start > 0, start, 1), -1, 1))
    nearer = np.where(outside, length * np.cos(np.maximum(angle - span, 0)), length)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(axis=1)


def _scan(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equals), its squared distance, and the distance to the next one."""
    squares = squared_distances(vectors, centroids)
    cluster, rows = squares.argmin(axis=1), np.arange(len(vectors))
    nearest = squares[rows, cluster]
    squares[rows, cluster] = np.iinfo(np.int64).max
    return cluster, nearest, np.sqrt(squares.min(axis=1))


def _assigned(state: DataFrame, centroids: np.ndarray, nearer: np.ndarray | None) -> DataFrame:
    """The state after each vector went to its nearest centroid; ``nearer`` is None for the first time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            if nearer is None:
                cluster, distance, other = _scan(vectors, centroids)
            else:
                cluster = batch.column(2).to_numpy().astype(np.int64)
                other = batch.column(4).to_numpy() - nearer[cluster]
                distance = ((vectors - centroids[cluster])**2).sum(axis=1)
                unsure = np.flatnonzero(np.sqrt(distance) + SLACK >= other * (1 - 1e-12))
                if len(unsure):
                    distance, cluster, other = distance.copy(), cluster.copy(), other.copy()
                    cluster[unsure], distance[unsure], other[unsure] = _scan(vectors[unsure], centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster.astype(np.int32)), pa.array(distance),
                 pa.array(other)], names=["vec_id", "vector", "cluster", "distance", "other"])

    return state.mapInArrow(run, STATE)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The clusters' means, rounded down, and the radii of their vectors around ``centroids``."""
    sums = [F.sum(F.get("vector", F.lit(i)).cast("long")) for i in range(centroids.shape[1])]
    found = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"), F.array(*sums).alias("sums"))
    new, radii = centroids.copy(), np.zeros(len(centroids))
    for row in found.collect():
        new[row["cluster"]] = [s // row["n"] for s in row["sums"]]
        radii[row["cluster"]] = np.sqrt(row["far"]) + SLACK
    return new, radii


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, components: int = 64, scale: int = 256,
                    salt: str = "2", watch: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of each usable row of ``vectors``.

    ``vectors`` has vec_id and embedding; other columns are ignored. Rows whose
    embedding is null, of another length than ``components``, or holds a null,
    NaN or infinite component are left out. Components count as floor(scale * x),
    at most 2**27 in size. The first centroids are the vectors with the smallest
    sha256 of "salt:vec_id". ``rounds`` times, every vector goes to its nearest
    centroid (of equals, the first), and each centroid that has vectors moves to
    their mean, rounded down; then vectors are assigned once more. Repeated rows
    count each; rows without a vec_id are clustered but never become a first
    centroid. With fewer than ``k`` vectors there are fewer centroids, and without
    any the result is empty. An inertia beyond 64 bits is null. ``watch`` is called
    with the state after each assignment.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, components, scale)
    centroids = first_centroids(whole, k, salt)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    path = new_folder(spark, "clusters")
    state = written(_assigned(whole, centroids, None), path)
    for _ in range(rounds):
        if watch:
            watch(state)
        new, radii = _moved(state, centroids)
        nearer = nearer_by(centroids, radii, new)
        earlier, path, centroids = path, new_folder(spark, "clusters"), new
        state = written(_assigned(state, centroids, nearer), path)
        remove_own(spark, earlier)
    own = state.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).collect()
    total = sum(2**63 if r["cluster_inertia"] is None else r["cluster_inertia"] for r in own)
    rows = [(r["cluster"], r["cluster_inertia"], total if total < 2**63 else None,
             sha256(",".join(map(str, centroids[r["cluster"]].tolist())).encode()).hexdigest()) for r in own]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (state.join(F.broadcast(named), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
