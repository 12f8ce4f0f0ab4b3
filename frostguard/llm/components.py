"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(edges: DataFrame) -> tuple:
    """Tells whether a set of edges has changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "below").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """The smallest node of every edge's component: node and component.

    ``edges`` has two columns of nodes; nodes without edges are not returned,
    nor is a component's smallest node.  Each round links a node's neighbours
    to its smallest neighbour, first the larger ones, then the smaller ones,
    so chains halve and components end as stars.  Rounds are stored under
    ``path``; a node with very many edges is joined like any other skewed key.
    """
    a, b = (F.col(c) for c in edges.columns)
    spark, step = edges.sparkSession, 0
    state = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("below")).distinct()
    state.write.parquet(f"{path}/0")
    state = spark.read.parquet(f"{path}/0")
    mark = _mark(state)
    while mark[0]:
        both = state.union(state.select("below", "node"))
        least = both.groupBy("node").agg(F.least(F.min("below"), F.col("node")).alias("least"))
        up = both.where("below > node").join(least, "node").select(F.col("below").alias("node"), F.col("least").alias("below")).distinct()
        least = up.groupBy("node").agg(F.min("below").alias("least"))
        moved = up.join(least, "node").where("below != least").select(F.col("below").alias("node"), F.col("least").alias("below"))
        step += 1
        moved.union(least).distinct().write.parquet(f"{path}/{step}")
        state = spark.read.parquet(f"{path}/{step}")
        before, mark = mark, _mark(state)
        if mark == before:
            break
    return state.select("node", F.col("below").alias("component"))
