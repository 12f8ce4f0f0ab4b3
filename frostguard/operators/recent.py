"""What a device measured in the last day, and whether it fails in the next.

Readings are first added up per device and second, so a device has a bounded
number of rows however often it reports.  These rows are cut into slices of
time that overlap by a day.  Within a slice every row enters a running total
at its own time and leaves it a day later, so a moving mean costs one sorted
pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
#: Seconds of one slice, at least a day.
SLICE = 30 * DAY


def day_around(readings: DataFrame, slice_seconds: int = SLICE) -> DataFrame:
    """Per device and second with readings: mean log temperature of the day before, and failure in the day after.

    ``readings`` has device_id, timestamp (whole seconds), a finite
    fridge_temperature_log and label (0, 1 or NULL), the first two not NULL.
    Returns device_id, second, mean_log_24h over the readings from 24 hours
    before up to that second, and fails_next_day, 1 when the device has a
    reading with label 1 after it and within 24 hours.
    """
    # Sums of decimals don't depend on the order of rows and cancel exactly.
    value = F.col("fridge_temperature_log").cast("decimal(28,17)")
    seconds = readings.groupBy("device_id", F.unix_seconds("timestamp").alias("second")).agg(
        F.sum(value).alias("total"), F.count("*").alias("n"), F.max("label").alias("label")
    )
    home = lambda shift: F.floor((F.col("second") + shift) / slice_seconds)
    # The slice of each row, and those that see it as their past or their future.
    placed = seconds.withColumn("slice", F.explode(F.array_distinct(F.array(home(0), home(DAY), home(-DAY)))))
    enters = F.struct(
        F.col("second").alias("at"), "total", "n", F.when(F.col("label") == 1, F.col("second")).alias("failed_at"),
        (F.col("slice") == home(0)).alias("asked"),
    )
    leaves = F.struct(
        (F.col("second") + DAY + 1).alias("at"), (-F.col("total")).alias("total"), (-F.col("n")).alias("n"),
        F.lit(None).cast("long").alias("failed_at"), F.lit(False).alias("asked"),
    )
    events = placed.select("device_id", "slice", F.inline(F.array(enters, leaves)))
    part = Window.partitionBy("device_id", "slice")
    so_far = part.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = part.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    moving = events.select(
        "device_id", "at", "asked",
        (F.sum("total").over(so_far).cast("double") / F.sum("n").over(so_far)).alias("mean_log_24h"),
        F.min("failed_at").over(later).alias("next_failure"),
    )
    fails = F.coalesce(F.col("next_failure") <= F.col("at") + DAY, F.lit(False))
    return moving.where("asked").select("device_id", F.col("at").alias("second"), "mean_log_24h", fails.cast("int").alias("fails_next_day"))


def with_day_around(readings: DataFrame, history: DataFrame, slice_seconds: int = SLICE) -> DataFrame:
    """``readings`` with mean_log_24h and fails_next_day, both over ``history``, which holds them too."""
    around = day_around(history, slice_seconds)
    return readings.withColumn("second", F.unix_seconds("timestamp")).join(around, ["device_id", "second"]).drop("second")
