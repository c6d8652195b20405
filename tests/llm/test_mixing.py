"""Mixing: targets against a step-by-step sharing, exact totals, and whole rounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from usagelens.llm.mixing import WEIGHTS, mixed_sizes, permuted, source_targets


def shared_out(sizes, share, most):
    """Hand out the total by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        found = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and found[s] > most * sizes[s]}
        if not above:
            return found
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_end_at_their_limits(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 50, 1000, 90_000]) for s in [None, "", "B", "a", "é", "z", ""]}
    sizes["big"] = 500
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, 1.5, 2.0).collect()}
    assert got == pytest.approx(shared_out(sizes, 1.5, 2.0))


def test_permutation_covers_every_index(spark):
    for size in (1, 2, 7, 100, 1009):
        rows = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(3)).alias("p"))
        assert sorted(r.p for r in rows.collect()) == list(range(size))


def test_sources_meet_their_targets_and_no_document_exceeds_twice_its_size(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.choice([0, 1, 9, 40, 700]), rng.choice(["a", "a", "a", "b", "c", None]), 1)
            for i in range(300)] + [(5, "same id", "a", 2), (5, "same id", "a", 2),
                                    (None, None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    first = mixed_sizes(docs, block=64).collect()
    assert len(first) == len(rows)
    assert Counter(map(tuple, first)) == Counter(map(tuple, mixed_sizes(docs, block=64).collect()))
    by_source = defaultdict(list)
    for r in first:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source_size, r.target].append(r)
    for (size, target), own in by_source.items():
        assert sum(r.size for r in own) == size
        assert abs(sum(r.taken for r in own) - target) <= 0.5
    assert mixed_sizes(docs.limit(0)).count() == 0
