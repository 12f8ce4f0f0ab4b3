"""Exact search for the vectors with the highest inner products.

Vectors are turned onto the axes of their singular value decomposition, where
the first few places hold most of every length.  A block of candidates is
read in order of descending length.  For each query the product of the first
places is known, and the rest can add no more than the product of both
remaining lengths (Cauchy-Schwarz): candidates that can't reach the query's
k-th best score so far are dropped, the others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and in a block of queries.
CANDIDATES, QUERIES = 1 << 13, 1 << 11
#: Candidates read between two looks at the bounds, and leading places that are multiplied first.
STEP, LEADING = 512, 24
#: Groups that the blocks of candidates are dealt into; every query is sent to each group once.
GROUPS = 128


def whole_vectors(rows: DataFrame, vector: Column, scale: int) -> DataFrame:
    """vec_id and the integer vector floor(scale * x), without rows that are NULL or not finite."""
    limit = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return rows.where(vector.isNotNull() & F.col("vec_id").isNotNull() & fine).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def _matrices(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """ids and vectors of each batch, one length of vector at a time."""
    for batch in batches:
        ids, lists = batch.column(at).to_numpy(zero_copy_only=False), batch.column(at + 1)
        sizes = np.diff(lists.offsets.to_numpy())
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        begins = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            yield ids[own], flat[begins[own][:, None] + np.arange(size)]


def rotation(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector, the right singular vectors of all vectors, strongest first.

    Tasks send only sums of products, whose size depends on the vectors' length alone.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for _, x in _matrices(batches, 0):
            y = x.astype(float)
            sums[x.shape[1]] = sums.get(x.shape[1], 0) + y.T @ y
        if sums:
            rows = [(size, i, row.tolist()) for size, s in sums.items() for i, row in enumerate(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows])],
                ["size", "i", "row"],
            )

    cells = (
        vectors.mapInArrow(products, "size long, i long, row array<double>")
        .select("size", "i", F.posexplode("row").alias("j", "value"))
        .groupBy("size", "i", "j").agg(F.sum("value").alias("value"))
    ).collect()
    out = {size: np.zeros((size, size)) for size in {c["size"] for c in cells}}
    for c in cells:
        out[c["size"]][c["i"], c["j"]] = c["value"]
    return {size: np.linalg.eigh(s)[1][:, ::-1] for size, s in out.items()}


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best candidates of one block: query number, candidate id and score."""
    order = np.argsort(-np.einsum("ij,ij->i", vectors, vectors), kind="stable")
    ids, exact = ids[order], vectors[order].astype(float)
    asked = queries.astype(float)
    turned, other = exact @ turn, asked @ turn
    lengths, longest = np.linalg.norm(exact, axis=1), np.linalg.norm(asked, axis=1)
    rest, other_rest = (np.linalg.norm(m[:, LEADING:], axis=1) for m in (turned, other))
    # Turning rounds a little; the bounds leave room for that.
    slack = 1e-9 * (1 + lengths.max(initial=0) * longest.max(initial=0))
    floor = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for lo in range(0, len(ids), STEP):
        part = slice(lo, lo + STEP)
        live = np.flatnonzero(lengths[lo] * longest + slack >= floor)
        if not live.size:
            break
        bound = other[live, :LEADING] @ turned[part, :LEADING].T + other_rest[live, None] * rest[part]
        row, col = np.nonzero((bound + slack >= floor[live, None]) & (query_ids[live, None] != ids[part]))
        row, col = live[row], col + lo
        if len(row) * 8 > len(live) * STEP:
            score = (asked @ exact[part].T)[row, col - lo]
        else:
            score = np.einsum("ij,ij->i", asked[row], exact[col])
        able = score >= floor[row]
        row, col, score = row[able], col[able], score[able]
        best = tuple(np.concatenate(x) for x in zip(best, (row, ids[col], score), strict=True))
        rank = np.lexsort((best[1], -best[2], best[0]))
        best = tuple(x[rank] for x in best)
        place = np.arange(len(rank)) - np.searchsorted(best[0], best[0])
        best = tuple(x[place < k] for x in best)
        kth = place[place < k] == k - 1
        floor[best[0][kth]] = best[2][kth]
    return best


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of every query vector with all other vectors.

    ``vectors`` has vec_id and an array of whole numbers.  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id, and a
    query has fewer rows if there are fewer other vectors of its length.  A
    vec_id that occurs twice counts as two candidates of one name, and a
    query is asked once for each of its rows.
    """
    turns = rotation(vectors)
    total = vectors.count()
    shipped = vectors.sparkSession.sparkContext.broadcast(turns)
    blocks = max(1, -(-total // CANDIDATES))
    gather = lambda rows, name: rows.groupBy(F.size("vector").alias("size"), F.col(f"{name}_block")).agg(
        F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(f"{name}_values")
    )
    candidates = gather(vectors.withColumn("c_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "c").withColumn(
        "c_group", F.col("c_block") % GROUPS
    )
    asked = vectors.where(is_query)
    share = max(1, -(-asked.count() // QUERIES))
    queries = gather(asked.withColumn("q_block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(share))), "q")
    # Every block of queries meets every block of candidates of the same length: few rows, each a whole matrix.
    # Spark judges the copies by the size of one, so it is told not to broadcast them.
    groups = F.sequence(F.lit(0).cast("long"), F.lit(min(blocks, GROUPS) - 1).cast("long"))
    spread = queries.withColumn("c_group", F.explode(groups)).hint("merge")
    pairs = spread.join(candidates, ["size", "c_group"]).select("size", "q_ids", "q_values", "c_ids", "c_values")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column(0)[i].as_py()
                array = lambda at: batch.column(at)[i].values.to_numpy(zero_copy_only=False)
                names, ids = array(1), array(3)
                row, found, score = search_block(
                    names, array(2).reshape(len(names), size), ids, array(4).reshape(len(ids), size), shipped.value[size], k
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[row]), pa.array(found, pa.int64()), pa.array(score.astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
