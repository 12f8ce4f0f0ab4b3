"""Unbroken runs of failure predictions per device.

A device's readings are cut into slices of time, so that even a device that
sends a large share of all readings is spread over many tasks.  Runs are found
within each slice; only the first and last run of a slice can go on in another
one, and these few are joined per device in a second step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of one slice.
SLICE = 6 * 3600


def _runs_in_slices(readings: DataFrame, slice_seconds: int) -> DataFrame:
    """Runs of equal ``failed`` within a slice, with the time of the slice's next reading after each."""
    sliced = readings.withColumn("slice", F.floor(F.unix_seconds("timestamp") / slice_seconds))
    order = Window.partitionBy("device_id", "slice").orderBy("timestamp", "reading_id")
    changed = F.coalesce(F.lag("failed").over(order) != F.col("failed"), F.lit(False))
    marked = sliced.select("*", changed.cast("int").alias("changed"), F.lead("timestamp").over(order).alias("next_at"))
    numbered = marked.withColumn("run", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct("timestamp", "reading_id")
    return numbered.groupBy("device_id", "slice", "run").agg(
        F.first("failed").alias("failed"),
        F.min(place).alias("first"),
        F.max("timestamp").alias("last_at"),
        F.count("*").alias("readings"),
        F.max_by("next_at", place).alias("next_at"),
    )


def failure_incidents(readings: DataFrame, slice_seconds: int = SLICE) -> DataFrame:
    """One row per run of failing readings of a device, as long as possible.

    ``readings`` has device_id, reading_id, timestamp and the boolean
    ``failed``, none NULL.  A device's readings go by timestamp, ties by
    reading_id.  Returns the run's first reading, its first and last time, its
    number of readings and the time of the device's next reading, NULL while
    there is none.
    """
    runs = _runs_in_slices(readings, slice_seconds)
    at_edge = (F.col("run") == 0) | F.col("next_at").isNull()
    inside = runs.where(~at_edge & F.col("failed")).select("device_id", "first", "last_at", "readings", F.col("next_at").alias("recovered_at"))
    # At most two runs a slice are left, so a device's rows grow with its time, not with its readings.
    order = Window.partitionBy("device_id").orderBy("slice", "run")
    goes_on = (F.col("run") == 0) & F.col("failed") & F.coalesce(F.lag("failed").over(order) & F.lag("next_at").over(order).isNull(), F.lit(False))
    edges = runs.where(at_edge).select(
        "*",
        (~goes_on).cast("int").alias("begins"),
        F.coalesce("next_at", F.lead("first.timestamp").over(order)).alias("after_at"),
    )
    numbered = edges.withColumn("incident", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.where("failed").groupBy("device_id", "incident").agg(
        F.min("first").alias("first"),
        F.max("last_at").alias("last_at"),
        F.sum("readings").alias("readings"),
        F.max_by("after_at", F.struct("slice", "run")).alias("recovered_at"),
    ).drop("incident")
    return joined.unionByName(inside).select(
        "device_id",
        F.col("first.reading_id").alias("first_reading_id"),
        F.col("first.timestamp").alias("started_at"),
        F.col("last_at").alias("last_failure_at"),
        "readings",
        "recovered_at",
    )
