"""Train/test splits.

The keyed split hashes each reading id with a seed, so a reading's split
never depends on other rows, partitioning or growth of the table, and no
sort or shuffle is needed.  The keyless split draws a seeded uniform number
per row; it is repeatable for the same input layout only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostguard.config import SPLIT, SplitSettings


def split_bucket(key: str | Column = "reading_id", settings: SplitSettings = SPLIT) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned number, mod buckets."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{settings.seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % settings.buckets).cast("int")


def split_label(bucket: str | Column = "bucket", settings: SplitSettings = SPLIT) -> Column:
    bucket = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.when(bucket < settings.train_buckets, F.lit("train")).when(bucket.isNotNull(), F.lit("test"))


def tag_split(df: DataFrame, key: str = "reading_id", settings: SplitSettings = SPLIT) -> DataFrame:
    """Add ``split`` ('train' or 'test') from the seeded hash of ``key``.

    Rows without a key are hashed by their other values, so they keep the
    train share instead of all landing in one split.
    """
    others = F.xxhash64(F.lit(settings.seed), *[F.col(c) for c in df.columns if c != key])
    return df.withColumn("split", split_label(split_bucket(F.coalesce(F.col(key), others), settings), settings))


def keyed_split_assignment(df: DataFrame, key: str = "reading_id", settings: SplitSettings = SPLIT) -> DataFrame:
    """One row per distinct key with its bucket and split."""
    return (
        df.select(key)
        .distinct()
        .withColumn("bucket", split_bucket(key, settings))
        .withColumn("split", split_label("bucket", settings))
    )


def random_split_keyless(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Tag every row 'train' or 'test' at random in one pass, without a key.

    A seeded ``rand`` per row gives the same assignment for the same seed and
    input partitioning; rows are neither sorted nor shuffled.
    """
    share = weights[0] / (weights[0] + weights[1])
    return df.withColumn(
        "split", F.when(F.rand(seed) < F.lit(share), F.lit("train")).otherwise(F.lit("test"))
    )
