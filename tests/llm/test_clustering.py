"""Clustering against a plain search over all centroids, in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from usagelens.llm.clustering import centroid_clusters, nearest_centroids


def test_the_nearest_centroid_is_found_and_ties_go_to_the_first():
    rng = np.random.default_rng(2)
    for k, dims, spread in ((1, 3, 5), (8, 2, 3), (20, 6, 4), (9, 64, 300)):
        vectors = rng.integers(-spread, spread, (500, dims))
        centroids = rng.integers(-spread, spread, (k, dims))
        every = ((vectors[:, None] - centroids) ** 2).sum(2)
        number, distance = nearest_centroids(vectors, centroids)
        assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def expected(rows, k, rounds, dims):
    """Each usable row's id, cluster, distance, both sums and digest, by the plain method."""
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [v for _, v in first[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
                for _, v in points]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(points, found) if m == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, sum(e for e, m in found if m == n), sum(e for e, _ in found), digests[n])
                  for (i, _), (d, n) in zip(points, found))


def test_clusters_equal_those_of_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, 0.5) for _ in range(4)]) for i in range(300)]
    rows += [(5, rows[5][1]), (7, rows[8][1]),  # repeated ids and vectors
             (900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0]),
             (904, [1.0, float("nan"), 0.0, 0.0]), (905, [float("-inf"), 0.0, 0.0, 0.0]), (906, [0.0] * 4)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows],
                                    "vec_id long, embedding array<double>, cluster string")
    for k in (1, 8):
        got = centroid_clusters(vectors, k=k, rounds=4, dims=4)
        assert sorted(map(tuple, got.collect())) == expected(rows, k, 4, 4)
    few = centroid_clusters(vectors.where("vec_id < 2"), dims=4)
    assert sorted(map(tuple, few.collect())) == expected(rows[:2], 8, 10, 4)
    assert centroid_clusters(vectors.limit(0), dims=4).count() == 0
