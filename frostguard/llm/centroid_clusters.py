"""Cluster whole-number vectors around centroids, exactly.

The nearest centroid is found by equal-average equal-variance search.  The
centroids are sorted by the mean of their components.  For each vector the
search begins at its own mean and goes outward.  Once the gap between the
means alone makes a centroid farther than the best so far, all beyond it are
farther too; others are ruled out when the gaps of mean and deviation together
do.  The rest are measured in whole numbers, so results don't depend on how
rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors measured at once in a task, and the largest component whose squared distances fit 64 bits.
BLOCK, LARGEST = 1 << 14, 1 << 25


def _mean_and_spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each vector's components, both times the number of components."""
    total = vectors.sum(axis=1)
    squares = vectors.shape[1] * np.einsum("ij,ij->i", vectors, vectors) - total * total
    return total.astype(float), np.sqrt(squares.astype(float))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    size, k = vectors.shape[1], len(centroids)
    mean, spread = _mean_and_spread(vectors)
    their_mean, their_spread = _mean_and_spread(centroids)
    order = np.argsort(their_mean, kind="stable")
    begin = np.searchsorted(their_mean[order], mean)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), k)
    for direction in (1, -1):
        live = np.arange(len(vectors))
        at = begin if direction == 1 else begin - 1
        while True:
            inside = (at >= 0) & (at < k)
            live, at = live[inside], at[inside]
            if not live.size:
                break
            c = order[at]
            # Rounding stays far below the thousandth part that the bounds leave free.
            limit = (size * best[live].astype(float) + 1) * 1.001
            gap = (mean[live] - their_mean[c]) ** 2
            near = gap <= limit
            live, at, c, gap, limit = live[near], at[near], c[near], gap[near], limit[near]
            measured = gap + (spread[live] - their_spread[c]) ** 2 <= limit
            rows, names = live[measured], c[measured]
            apart = vectors[rows] - centroids[names]
            distance = np.einsum("ij,ij->i", apart, apart)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (names < number[rows]))
            best[rows[closer]], number[rows[closer]] = distance[closer], names[closer]
            at = at + direction
    return number, best


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for lo in range(0, batch.num_rows, BLOCK):
            part = batch.slice(lo, BLOCK)
            yield part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid that has vectors moves to the rounded-down mean of them."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, x in _blocks(batches, size):
            number, _ = nearest_centroids(x, centroids)
            np.add.at(total, number, x)
            count += np.bincount(number, minlength=k)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))], ["cluster", "n", "total"]
        )

    places = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(size)]
    rows = vectors.mapInArrow(sums, "cluster long, n long, total array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), *places).collect()
    moved = centroids.copy()
    for r in rows:
        moved[r["cluster"]] = [r[f"c{i}"] // r["n"] for i in range(size)]
    return moved


def cluster_vectors(vectors: DataFrame, size: int = 64, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after some rounds of moving them to their vectors' mean.

    ``vectors`` has vec_id and an array of whole numbers.  Only vectors of
    ``size`` components, each within 2^25 of 0, take part; others are left
    out.  The first centroids are the vectors whose ids, hashed with the seed,
    come first; with fewer vectors there are fewer centroids.  Repeated rows
    count as often as they come.  Returns vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distance summed over the cluster and over
    all) and centroid_sha256, the digest of the cluster's final centroid as
    comma-joined numbers.  An empty table gives no rows.  Only centroids and
    their sums reach the driver.
    """
    spark = vectors.sparkSession
    fits = (F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    vectors = vectors.where(fits).select("vec_id", "vector")
    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(k)
    centroids = np.array([r["vector"] for r in first.collect()], np.int64).reshape(-1, size)
    out = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{out}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _next_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _blocks(batches, size):
            number, distance = nearest_centroids(x, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = vectors.mapInArrow(assign, out)
    spread = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    clusters = spark.createDataFrame(
        [(c, s, sum(spread.values()), digest(c)) for c, s in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per cluster joins every vector.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
