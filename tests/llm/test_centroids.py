"""Centroid clustering against exact k-means over all distances."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from regiondex.llm.centroids import cluster_vectors, nearer_by

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string, label int"


def plain_kmeans(rows, k, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def assign():
        squares = [[sum((a - b)**2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(s.index(min(s)), min(s)) for s in squares]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (cluster, _) in zip(kept, found) if cluster == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = sum(d for _, d in found)
    return sorted(((i, c, d, sum(e for x, e in found if x == c), total,
                    sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                   for (i, _), (c, d) in zip(kept, found)), key=str)


@pytest.mark.parametrize("k", [1, 5, 12, 500])
def test_clusters_match_plain_kmeans(spark, k):
    rng = random.Random(k)
    middles = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.3))) for x in rng.choice(middles)]) for i in range(200)]
    rows += [(3, rows[3][1]), (201, rows[5][1]), (None, rows[6][1]), (202, None), (203, []), (204, [1.0] * 5),
             (205, [None, 1.0, 1.0, 1.0]), (206, [math.nan, 1.0, 1.0, 1.0]), (207, [1.0, math.inf, 1.0, 1.0]), (208, [0.0] * 4)]
    docs = spark.createDataFrame([(i, v, "a", "b", 1) for i, v in rows], SCHEMA)
    found = cluster_vectors(docs, k=k, components=4)
    assert sorted(map(tuple, found.collect()), key=str) == plain_kmeans(rows, k, 5, 4)


def test_no_usable_vector_gives_no_row(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, [1.0], "a", "b", 1)], SCHEMA)).count() == 0


def test_huge_components_are_limited(spark):
    rows = [(1, [3e38, 0.0], "a", "b", 1), (2, [-3e38, 0.0], "a", "b", 1)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=1, components=2).collect()
    assert {r.distance for r in found} == {2**54}


def test_sphere_bound_holds_and_is_below_the_full_drift():
    rng = np.random.default_rng(3)
    tighter = 0
    for _ in range(50):
        centres = rng.integers(-200, 200, (5, 3))
        moved = centres + rng.integers(-60, 60, (5, 3))
        radii = rng.uniform(1, 120, 5)
        bound = nearer_by(centres, radii, moved)
        points = rng.normal(size=(5, 2000, 3))
        points *= (radii[:, None] * rng.uniform(0.8, 1, (5, 2000)) / np.linalg.norm(points, axis=2))[:, :, None]
        points += centres[:, None]
        for a in range(5):
            others = [j for j in range(5) if j != a]
            before = np.linalg.norm(points[a][:, None] - centres[others], axis=2)
            after = np.linalg.norm(points[a][:, None] - moved[others], axis=2)
            assert (before - after).max() <= bound[a] + 1e-9
            tighter += bound[a] < np.linalg.norm((moved - centres)[others], axis=1).max() - 1e-9
    assert tighter > 100
