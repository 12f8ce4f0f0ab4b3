"""Split a corpus into shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a row's hash.  The directory starts with
as many bits as the corpus needs on average; only buckets over the byte limit
split on one more bit, and only their rows are looked at again, until every
shard fits.  Adding rows later splits the shards they overfill and leaves the
others as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostguard.workspace import job_dir

#: Bytes of text in a shard, at most.
SHARD_BYTES = 64 << 20
HASH_BITS = 64


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the row's hash."""
    return F.shiftrightunsigned("hash", HASH_BITS - bits) if bits else F.lit(0).cast("long")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) its shard.

    Returns doc_id, n_bytes, shard_bits, shard_prefix, shard_id (the prefix
    as a string of bits, 'all' if one shard holds everything), shard_bytes
    and over_limit.  NULL texts have no bytes.  Rows are told apart by doc_id
    and text; a bucket that no bit can split (one row, or copies of one row,
    larger than the limit) stays whole and is marked over_limit.  An empty
    table has no shards.  Other columns are ignored.
    """
    spark, base = docs.sparkSession, job_dir(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64("doc_id", text).alias("hash")
    ).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits, closed = max(0, math.ceil(math.log2(max(1, total / limit)))), []
    while True:
        bucketed = rows.withColumn("shard_prefix", _prefix(bits))
        sizes = bucketed.groupBy("shard_prefix").agg(
            F.sum("n_bytes").alias("shard_bytes"), (F.min("hash") == F.max("hash")).alias("one_hash")
        )
        path = f"{base}/bits={bits}"
        (
            bucketed.join(sizes, "shard_prefix")
            .withColumn("fits", (F.col("shard_bytes") <= limit) | F.col("one_hash"))
            .drop("one_hash")
            .write.partitionBy("fits").parquet(path)
        )
        done = spark.read.schema("doc_id long, n_bytes long, hash long, shard_prefix long, shard_bytes long, fits boolean")
        level = done.parquet(path)
        closed.append(level.where("fits").withColumn("shard_bits", F.lit(bits)))
        rows = level.where("not fits").select("doc_id", "n_bytes", "hash")
        if rows.isEmpty():
            break
        bits += 1
    out = closed[0]
    for level in closed[1:]:
        out = out.unionByName(level)
    name = F.when(F.col("shard_bits") == 0, "all").otherwise(
        F.expr("right(lpad(bin(shard_prefix), 64, '0'), shard_bits)")
    )
    return out.select(
        "doc_id", "n_bytes", "shard_bits", "shard_prefix", name.alias("shard_id"), "shard_bytes",
        (F.col("shard_bytes") > limit).alias("over_limit"),
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the rows of ``docs`` into one folder per shard; doc_id must be unique and not NULL."""
    placed = docs.join(shards.select("doc_id", "shard_id"), "doc_id")
    placed.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
