"""A keyed table that a stream changes batch by batch.

A batch writes only its own rows, as a change file.  Reading the table merges
the stored base with the changes since.  When the changes have grown to a good
part of the base, a batch also writes both together as the new base; so the
bytes written follow the size of the batches, and reading never merges much
more than the table itself.

The merge must give the same result in any order and for repeated rows.  A
batch that is run again after a stop then replaces its files and changes
nothing else.  A small state row per batch, written last, says which base
counts; readers see the table as the last finished batch left it.  Replaced
bases and merged changes stay on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.streaming.sinks import read_batch, read_batches, read_between, write_batch

#: A new base is written after this many batches at least, and once the changes have this share of its rows.
COMPACT_BATCHES, COMPACT_SHARE = 8, 0.25

STATE = T.StructType([T.StructField(c, T.LongType()) for c in ("batch", "base", "base_rows", "change_rows")])
Merge = Callable[[DataFrame], DataFrame]


def _state(spark: SparkSession, root: str, batch_id: int | None = None) -> dict[str, int]:
    """Which batch wrote the present base, its rows and those changed since; of the last batch if none is given."""
    if batch_id is not None:
        row = read_batch(spark, f"{root}/state", STATE, batch_id).first()
    else:
        row = read_batches(spark, f"{root}/state", STATE).orderBy(F.desc("batch")).first()
    return row.asDict() if row else {"batch": -1, "base": -1, "base_rows": 0, "change_rows": 0}


def _unmerged(spark: SparkSession, root: str, schema: T.StructType, base: int, up_to: int) -> DataFrame:
    changes = read_between(spark, f"{root}/changes", schema, base, up_to)
    return read_batch(spark, f"{root}/base", schema, base).unionByName(changes) if base >= 0 else changes


def read_table(spark: SparkSession, root: str, schema: T.StructType, merge: Merge) -> DataFrame:
    """The table as the last finished batch left it."""
    state = _state(spark, root)
    return merge(_unmerged(spark, root, schema, state["base"], state["batch"]))


def change_table(batch: DataFrame, batch_id: int, root: str, merge: Merge) -> None:
    """Merge a batch's rows into the table under ``root``."""
    spark, schema = batch.sparkSession, batch.schema
    write_batch(merge(batch), f"{root}/changes", batch_id)
    state = _state(spark, root, batch_id - 1)
    base, base_rows = state["base"], state["base_rows"]
    change_rows = state["change_rows"] + read_batch(spark, f"{root}/changes", schema, batch_id).count()
    if batch_id - base >= COMPACT_BATCHES and change_rows >= COMPACT_SHARE * base_rows:
        write_batch(merge(_unmerged(spark, root, schema, base, batch_id)), f"{root}/base", batch_id)
        base, change_rows = batch_id, 0
        base_rows = read_batch(spark, f"{root}/base", schema, base).count()
    write_batch(spark.createDataFrame([(batch_id, base, base_rows, change_rows)], STATE).coalesce(1), f"{root}/state", batch_id)
