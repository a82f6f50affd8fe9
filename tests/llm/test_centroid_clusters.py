"""Clusters of small made-up vectors, against comparing everything."""

import hashlib
import math

import numpy as np
import pytest

from feedlens.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows, width, clusters, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    lot = lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (lot(r[0]), r[1]))[:clusters]]
    for n in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
        for k in range(len(centroids)) if n < rounds else ():
            own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    return sorted((i, k, d) for (i, _), (d, k) in zip(kept, found)), centroids


@pytest.mark.parametrize("clusters", [1, 5, 500])
def test_clusters_equal_those_of_full_comparison(spark, clusters):
    rng = np.random.default_rng(7)
    groups = rng.normal(size=(4, 6))
    rows = [(i, [float(np.float32(x)) for x in groups[i % 4] + rng.normal(size=6) / 4], "x") for i in range(150)]
    rows += rows[:5] + [(900 + i, [1.0] * 6, None) for i in range(9)]
    rows += [(1000, None, "x"), (1001, [], "x"), (1002, [1.0] * 5, "x"), (1003, [1.0] * 5 + [None], "x"),
             (1004, [1.0] * 5 + [math.nan], "x"), (1005, [math.inf] + [1.0] * 5, "x"), (1006, [0.0] * 6, "x")]
    got, centroids = centroid_clusters.centroid_clusters(spark.createDataFrame(rows, SCHEMA), clusters, 4, 6, leading=2)
    want, means = _plain(rows, 6, clusters, 4)
    assert sorted(map(tuple, got.collect())) == want and centroids.tolist() == means


def test_most_full_distances_are_spared():
    rng = np.random.default_rng(2)
    centroids = (rng.normal(size=(8, 16)) * ([2000] * 3 + [20] * 13)).astype(int)
    v = (centroids[rng.integers(0, 8, 1000)] + rng.normal(size=(1000, 16)) * 20).astype(int)
    axes = np.linalg.eigh(np.cov(v.T))[1][:, ::-1]
    cluster, distance, compared = centroid_clusters.nearest_centroids(v, *centroid_clusters._turned(v, axes, 3), centroids, axes)
    every = ((v[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all() and compared < 1500


def test_no_vectors_no_clusters(spark):
    got, centroids = centroid_clusters.centroid_clusters(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert got.count() == 0 and len(centroids) == 0
