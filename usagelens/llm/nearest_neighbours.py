"""Approximate search for the largest inner products with a hash-prefix forest.

Each tree gives every vector a string of hash bits, the sides of random hyperplanes on which it
lies, and keeps the strings sorted. A query descends every tree to its longest matching prefix and
then ascends all trees in step, one bit at a time, until their ranges hold enough candidates; these
are compared exactly. One more component makes all vectors equally long, so that the largest inner
product is the smallest angle.

The vectors are dealt over blocks of bounded size with a forest each. All queries visit every
block, and their best results are merged.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .shipping import importable

#: Trees, and hash bits of a string.
TREES, BITS = 32, 32
#: Vectors and queries of a block.
BLOCK, QUERIES = 25_000, 5_000
#: The ranges of all trees together hold this many times the vectors of a block. Since they
#: overlap, that is about two thirds of its vectors. It suits vectors without any clusters, where
#: fewer candidates miss neighbours. For others, lower it as far as the measured recall allows.
SHARE = 0.9


@lru_cache(maxsize=4)
def _planes(length: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((length + 1, TREES * BITS)).astype(np.float32)


def _strings(vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """The hash string of each vector in each tree, as a number."""
    planes = _planes(vectors.shape[1])
    sides = vectors.astype(np.float32) @ planes[:-1] + extra[:, None].astype(np.float32) * planes[-1]
    bits = (sides > 0).reshape(len(vectors), TREES, BITS)
    return (bits * (1 << np.arange(BITS, dtype=np.int64)[::-1])).sum(2)


class Forest:
    """Sorted hash strings of distinct vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        strings = _strings(vectors, np.sqrt(squares.max(initial=0) - squares))
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.strings = np.take_along_axis(strings.T, self.order, 1)

    def ranges(self, queries: np.ndarray, share: float,
               least: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the range of strings with the prefix at which it stops.

        The ranges of a query hold ``least`` different vectors or more, if there are so many.
        """
        own = _strings(queries, np.zeros(len(queries))).T
        low, high = np.zeros((2, *own.shape), np.int64)
        enough = max(share * self.order.shape[1], TREES * least)
        climbing = np.arange(len(queries))
        for dropped in range(BITS + 1):
            prefix = own[:, climbing] >> dropped
            for t, strings in enumerate(self.strings):
                low[t, climbing] = np.searchsorted(strings, prefix[t] << dropped)
                high[t, climbing] = np.searchsorted(strings, (prefix[t] + 1) << dropped)
            climbing = climbing[(high - low)[:, climbing].sum(0) < enough]
            if not len(climbing):
                break
        return low, high

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        seen = np.zeros(self.order.shape[1], bool)
        for order, a, b in zip(self.order, low, high, strict=True):
            seen[order[a:b]] = True
        return np.flatnonzero(seen)


def _search(block: pa.Table, length: int, k: int, share: float) -> pa.Table:
    """The ``k`` nearest vectors of a block for each query that visits it."""
    asks, ids = block["asks"].to_numpy(), block["id"].to_numpy()
    vectors = block["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    rows = np.flatnonzero(~asks)
    rows = rows[np.argsort(ids[rows], kind="stable")]
    if len(rows) and asks.any():
        # Equal vectors are one entry with its ids in order: a result never needs more than k + 1.
        distinct, entry = np.unique(vectors[rows], axis=0, return_inverse=True)
        members = rows[np.argsort(entry.ravel(), kind="stable")]
        ends = np.cumsum(np.bincount(entry.ravel()))
        starts = np.concatenate([[0], ends[:-1]])
        forest, queries = Forest(distinct), np.flatnonzero(asks)
        low, high = forest.ranges(vectors[queries], share, k + 1)
        for i, query in enumerate(queries):
            near = forest.candidates(low[:, i], high[:, i])
            rough = distinct[near] @ vectors[query]
            if len(near) > k + 1:
                least = np.partition(rough, -(k + 1))[-(k + 1)]
                near = near[rough >= least - 1e-5 * np.abs(rough).max()]
            some = np.concatenate([members[starts[e]:min(ends[e], starts[e] + k + 1)] for e in near])
            some = some[ids[some] != ids[query]]
            exact = (vectors[some].astype(np.float64) * vectors[query].astype(np.float64)).sum(1)
            best = np.lexsort((ids[some], -exact))[:k]
            found.append((np.full(len(best), ids[query]), ids[some][best], exact[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()),
                     "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner product in
    double precision; equal scores go to the smaller id. A row is never its own neighbour. Null
    ids, and vectors that are null, zero or hold null or non-finite components, take no part, and
    only vectors of equal length are compared. Repeated rows of one query give one result.

    ``share`` trades time for recall: the work grows with it, and ``TREES`` compares everything.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col)

        def bad(x: Column) -> Column:
            return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return rows.where(F.col(id_col).isNotNull() & vector.isNotNull() & ~F.exists(vector, bad)
                          & F.exists(vector, lambda x: x != 0)) \
            .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"),
                    F.size(vector).alias("length"))

    data, asking = usable(vectors), usable(queries).dropDuplicates(["id", "length"])
    blocks, asking_blocks = -(-data.count() // BLOCK) or 1, -(-asking.count() // QUERIES) or 1

    def dealt(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    rows = data.select("*", dealt(blocks, 1).alias("b"), every(asking_blocks).alias("q"),
                       F.lit(False).alias("asks")).unionByName(
        asking.select("*", every(blocks).alias("b"), dealt(asking_blocks, 2).alias("q"),
                      F.lit(True).alias("asks")))
    found = importable(rows).groupBy("length", "b", "q").applyInArrow(
        lambda key, block: _search(block, key[0].as_py(), k, share),
        "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
