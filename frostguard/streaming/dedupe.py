"""Pass each arriving reading on once, however often gateways re-send it.

A streaming aggregation keyed by reading id keeps, in Spark's state store,
the earliest copy seen so far and the first and last micro-batch in which
the id appeared (``current_timestamp()`` is fixed per micro-batch and is
restored from the offset log when a batch is replayed).  In update mode each
batch reports only the ids it touched; an id whose first and last batch are
both this one is new, and its earliest copy in the batch is passed on.  Ids
seen before are not passed on again.  Partial aggregation reduces copies in
every task before the shuffle, so a heavily re-sent id never sits whole in
one task.  State is kept per id with no expiry, because a re-send may come
at any time.  Consecutive micro-batches must start in different
milliseconds, which any batch that reads and writes files does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.sources.schemas import INCOMING_READINGS
from frostguard.streaming.sinks import read_batches, run_available, write_batch

COLUMNS = INCOMING_READINGS.fieldNames()


def first_copies(arriving: DataFrame) -> DataFrame:
    """Per reading id: earliest copy so far and the first and last batch time it was seen."""
    others = [c for c in COLUMNS if c != "reading_id"]
    stamped = arriving.withColumn("batch_time", F.current_timestamp())
    return stamped.groupBy("reading_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("row"),
        F.min("batch_time").alias("first_seen"),
        F.max("batch_time").alias("last_seen"),
    )


def new_in_batch(updated: DataFrame) -> DataFrame:
    """The earliest copies of ids that appeared for the first time in this batch."""
    others = [c for c in COLUMNS if c != "reading_id"]
    return updated.where(F.col("first_seen") == F.col("last_seen")).select(
        "reading_id", *[F.col(f"row.{c}").alias(c) for c in others]
    )


def dedupe_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the de-duplicating stream over everything available; returns the passed-on rows."""
    reader = spark.readStream.schema(INCOMING_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = f"{out_dir}/readings"
    query = (
        first_copies(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(new_in_batch(batch), out, batch_id))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_batches(spark, out, INCOMING_READINGS)
