"""The usual temperature range of each device, from small summaries of its earlier days.

A day's readings are summed up in a quantile sketch of bounded size.  Sketches
merge, so the range before a day is made from the stored sketches of all
earlier days without reading a single old reading again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch: ranks are off by about 0.3% of the readings.
SKETCH_SIZE = 1000
KEY = ["device_id", "day"]


def daily_summaries(readings: DataFrame) -> DataFrame:
    """device_id, day, number of readings and a quantile sketch of fridge_temperature."""
    return readings.groupBy(*KEY).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("fridge_temperature", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def usual_ranges(summaries: DataFrame, least: int = 20) -> DataFrame:
    """Quartiles of all earlier days of the device, and the bounds 1.5 times their distance beyond them.

    They are NULL while the device has fewer than ``least`` earlier readings.
    A device has one row a day, so its rows in one task grow with time only.
    """
    earlier = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = F.sum("readings").over(earlier) >= least
    merged = summaries.select(
        *KEY, "readings", F.when(known, F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(earlier)).alias("history")
    )
    quartile = lambda p: F.kll_sketch_get_quantile_double("history", F.lit(p))
    spread = F.col("q3") - F.col("q1")
    return merged.select(*KEY, "readings", quartile(0.25).alias("q1"), quartile(0.75).alias("q3")).select(
        *KEY, "q1", "q3", (F.col("q1") - 1.5 * spread).alias("low"), (F.col("q3") + 1.5 * spread).alias("high"), "readings"
    )


def outliers(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """The readings outside their device's range of that day, with the range."""
    bounds = ranges.where(F.col("low").isNotNull()).select(*KEY, "low", "high")
    return readings.join(bounds, KEY).where((F.col("fridge_temperature") < F.col("low")) | (F.col("fridge_temperature") > F.col("high")))


def count_outliers(ranges: DataFrame, found: DataFrame) -> DataFrame:
    """Every device and day with its range, readings and number of outliers (NULL without a range)."""
    counts = found.groupBy(*KEY).agg(F.count("*").alias("outliers"))
    counted = F.when(F.col("low").isNotNull(), F.coalesce("outliers", F.lit(0)))
    return ranges.join(counts, KEY, "left").select(*ranges.columns, counted.alias("outliers"))
