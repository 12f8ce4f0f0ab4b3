"""Notice devices that stop reporting while others go on.

Of every device and UTC day only the first and last reading time are kept: no
gap within a day lasts longer than a day.  First and last times merge in any
order, so late and repeated readings need no special care, and a silence that
was reported is corrected as soon as a reading from within it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.functions.cleaning import concat_date_time, parse_reading_time, parse_reading_time_utc_wallclock
from frostguard.sources.schemas import INCOMING_READINGS
from frostguard.streaming.merged_table import change_table, read_table
from frostguard.streaming.sinks import run_available

DAY = 86_400

ACTIVE_DAYS = T.StructType([T.StructField(c, T.LongType()) for c in ("device_id", "day", "first_at", "last_at", "newest")])


def _merge(days: DataFrame) -> DataFrame:
    return days.groupBy("device_id", "day").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.max("newest").alias("newest")
    )


def active_days(readings: DataFrame) -> DataFrame:
    """Per device and day: first and last reading time, and the last one that isn't later than its arrival.

    Times are epoch seconds.  Readings without a device or a valid time are left out.
    """
    text = concat_date_time("date", "time")
    plausible = parse_reading_time_utc_wallclock(text) <= F.col("received_at")
    times = readings.select("device_id", F.unix_seconds(parse_reading_time(text)).alias("at"), plausible.alias("plausible"))
    rows = times.where("device_id IS NOT NULL AND at IS NOT NULL").select(
        "device_id", F.floor(F.col("at") / DAY).alias("day"), F.col("at").alias("first_at"), F.col("at").alias("last_at"),
        F.when(F.col("plausible"), F.col("at")).alias("newest"),
    )
    return _merge(rows)


def silences(days: DataFrame, longest: int = DAY) -> DataFrame:
    """Stretches of over ``longest`` seconds without a reading, a day at least.

    A stretch ends with the device's next reading, or lasts on when the newest
    reading of all devices is that much later; ``resumed_at`` is then NULL.
    """
    order = Window.partitionBy("device_id").orderBy("day")
    newest = days.agg(F.max("newest").alias("now"))
    following = days.select("device_id", "last_at", F.lead("first_at").over(order).alias("next_at")).join(F.broadcast(newest))
    silent = following.where(F.coalesce("next_at", "now") - F.col("last_at") > longest)
    return silent.select(
        "device_id", F.timestamp_seconds("last_at").alias("silent_since"), F.timestamp_seconds("next_at").alias("resumed_at")
    )


def current_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """All silences as the last batch left them, those that last on included."""
    return silences(read_table(spark, f"{out_dir}/days", ACTIVE_DAYS, _merge))


def silence_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all available readings, however late, and return the silences."""
    reader = spark.readStream.schema(INCOMING_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).writeStream
        .foreachBatch(lambda batch, batch_id: change_table(active_days(batch), batch_id, f"{out_dir}/days", _merge))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return current_silences(spark, out_dir)
