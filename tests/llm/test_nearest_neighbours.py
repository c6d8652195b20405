"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from usagelens.llm.nearest_neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(ids, vectors, query, k):
    scores = (vectors.astype(np.float64) * query[1].astype(np.float64)).sum(1)
    other = ids != query[0]
    order = np.lexsort((ids[other], -scores[other]))[:k]
    return list(zip(ids[other][order].tolist(), scores[other][order].tolist(), strict=True))


def test_recall_on_vectors_without_clusters(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((12_000, 24)).astype(np.float32) * rng.uniform(0.5, 1, (12_000, 1))
    vectors = vectors.astype(np.float32)
    ids = np.arange(len(vectors))
    docs = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, vectors)], SCHEMA)
    found = {}
    for r in nearest(docs, docs.where("vec_id % 200 = 0")).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for i in range(0, len(ids), 200):
        best = dict(brute_force(ids, vectors, (i, vectors[i]), 20))
        assert len(found[i]) == 20
        hits += len(best.keys() & found[i].keys())
        assert all(found[i][j] == best[j] for j in best.keys() & found[i].keys())
    assert hits >= 0.9 * 20 * len(found)


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.integers(-3, 4, (40, 6)), rng.integers(1, 40, 40), 0).astype(np.float32)
    vectors = vectors[(vectors != 0).any(1)]
    ids = rng.permutation(len(vectors))
    rows = [(int(i), v.tolist(), 0) for i, v in zip(ids, vectors)]
    bad = [(5000, None, 0), (5001, [0.0] * 6, 0), (5002, [1.0, None] * 3, 0),
           (5003, [float("nan")] * 6, 0), (5004, [float("inf")] * 6, 0), (None, [1.0] * 6, 0)]
    docs = spark.createDataFrame(rows + bad, SCHEMA)
    found = {}
    for r in sorted(nearest(docs, docs).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {int(i): brute_force(ids, vectors, (i, v), 20) for i, v in zip(ids, vectors)}
    few = docs.where("vec_id < 3")
    assert nearest(few, few).count() == 6
    assert nearest(docs.limit(0), docs.limit(0)).count() == 0
