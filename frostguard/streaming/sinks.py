"""Exactly-once batch outputs for streaming jobs.

Each micro-batch writes into its own ``batch_id=<n>`` folder with overwrite,
so when Spark replays a batch after a failure (same offsets, same state
version) the folder is rewritten with the same rows instead of gaining a
second copy.  Readers see the union of all batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from frostguard.sources.tables import read_or_empty


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace this batch's folder under ``root`` with ``df``."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by every batch under ``root`` (empty when nothing was written)."""
    return read_or_empty(spark, root, _with_batch(schema)).select(*schema.fieldNames())


def read_between(spark: SparkSession, root: str, schema: T.StructType, after: int, up_to: int) -> DataFrame:
    """Rows written by the batches after one and up to another; a replayed batch never sees later rows."""
    rows = read_or_empty(spark, root, _with_batch(schema))
    return rows.where((F.col("batch_id") > after) & (F.col("batch_id") <= up_to)).select(*schema.fieldNames())


def read_earlier_batches(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id``; a replayed batch never sees its own rows."""
    return read_between(spark, root, schema, -1, batch_id - 1)


def read_batch(spark: SparkSession, root: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by one batch (none if it wrote nothing)."""
    return read_or_empty(spark, batch_folder(root, batch_id), schema)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has consumed its input."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
