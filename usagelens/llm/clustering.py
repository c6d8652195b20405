"""Clusters of vectors around centroids, in exact integer arithmetic.

Each vector finds its nearest centroid by a threshold algorithm. Every dimension keeps the
centroids sorted by their value there, and a search walks outward from the vector's own value,
in all dimensions in step. A centroid is measured in full when it is first met. One not met yet is
at least as far away as the frontier, the sum of the squared gaps reached in each dimension; once
that strictly exceeds the best distance, no other centroid can be nearer or tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shipping import importable
from .staging import staged

#: Largest component, after scaling, whose squared distances surely fit in 64 bits.
_LARGEST = 1 << 26
_FAR = np.int64(1) << 28
#: Components that a task compares at once.
_AT_ONCE = 1 << 19


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``centroids`` for each row of ``vectors`` and the squared distance to it.

    Of several nearest ones, the first counts. Both arrays hold integers, a row per point.
    """
    k, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    values = np.vstack([np.full(dims, -_FAR), values, np.full(dims, _FAR)])  # ends of the lists
    column = np.arange(dims)
    rows = np.arange(len(vectors))
    above = np.empty(vectors.shape, np.int64)
    for d in range(dims):
        above[:, d] = np.searchsorted(values[:, d], vectors[:, d])
    below = above - 1
    met = np.zeros((len(vectors), k), bool)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.zeros(len(vectors), np.int64)
    while len(rows):
        own = vectors[rows]
        down, up = own - values[below, column], values[above, column] - own
        downward = down <= up
        at = np.where(downward, below, above)
        reached = np.zeros((len(rows), k), bool)
        reached[np.arange(len(rows))[:, None], order[at - 1, column]] = True
        reached &= ~met[rows]
        met[rows] |= reached
        for c in range(k):
            new = rows[reached[:, c]]
            distance = ((vectors[new] - centroids[c]) ** 2).sum(1)
            nearer = (distance < best[new]) | ((distance == best[new]) & (c < number[new]))
            best[new[nearer]], number[new[nearer]] = distance[nearer], c
        frontier = (np.minimum(down, up) ** 2).sum(1)
        going = (frontier <= best[rows]) & ~met[rows].all(1)
        rows = rows[going]
        below, above = (below - downward)[going], (above + ~downward)[going]
    return number, best


def _blocks(batches: Iterable[pa.RecordBatch], dims: int
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of ``batches`` that fit in little memory, each with its vectors as a matrix."""
    step = max(1, _AT_ONCE // dims)
    for batch in batches:
        for i in range(0, len(batch), step):
            part = batch.slice(i, step)
            yield part, part.column("at").flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def scaled_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``at``, each component times ``scale`` and rounded down, of the usable vectors.

    Vectors that are null, have another number of components, or hold null, infinite or NaN ones
    are left out. A component too large for exact distances fails the job.
    """
    usable = (F.size("raw") == dims) & F.forall(
        "raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def exact(x):
        whole = F.floor(x.cast("double") * scale)
        return F.when(F.abs(whole) <= _LARGEST, whole.cast("int")).otherwise(
            F.raise_error(F.lit("a vector component is too large for exact distances")).cast("int"))

    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("raw")) \
        .where(usable).select("id", F.transform("raw", exact).alias("at"))


def _assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and ``distance`` of each point."""
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in _blocks(batches, centroids.shape[1]):
            number, distance = nearest_centroids(own, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    return importable(points).mapInArrow(assign, f"id {kind}, cluster int, distance long")


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their points, rounded down.

    Each task returns one row of sums per cluster, and Spark adds these up; a centroid without
    points stays where it is.
    """
    k, dims = centroids.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, own in _blocks(batches, dims):
            number, _ = nearest_centroids(own, centroids)
            counts += np.bincount(number, minlength=k)
            for c in range(k):
                sums[c] += own[number == c].sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), pa.array(list(sums))],
            ["cluster", "n", "sums"])

    found = importable(points.select("at")).mapInArrow(add, "cluster int, n long, sums array<long>") \
        .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
            *(F.sum(F.col("sums")[d]) for d in range(dims))).alias("sums"))
    moved = centroids.copy()
    for row in found.where("n > 0").collect():
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64,
                      scale: int = 1024, seed: int = 3, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """Assign every usable vector to one of ``k`` clusters after ``rounds`` moves of their centroids.

    Vectors are compared as integers (see ``scaled_vectors``), so results are the same on any
    cluster. The first centroids are the vectors whose ids, behind ``seed``, have the smallest
    SHA-256 digests; of rows with one id, those with smaller components come first. With fewer
    than ``k`` vectors each starts a cluster, and without any the result is empty.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sums
    over the cluster and over all), and ``centroid_sha256``, the digest of the final centroid's
    components as decimal numbers joined by commas. Only sums per cluster reach the driver.
    """
    points = staged(scaled_vectors(vectors, dims, scale, id_col, vector_col), "scaled-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "at").limit(k).collect()
    centroids = np.array([row["at"] for row in first], np.int64).reshape(-1, dims)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(points, centroids)
        points = staged(_assigned(points, centroids), "assigned-vectors")
    else:
        points = points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    sums = {row["cluster"]: row["n"] for row in
            points.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = points.sparkSession.createDataFrame(
        [(c, sums.get(c, 0), sum(sums.values()), text) for c, text in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return points.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia",
        "centroid_sha256")
