"""Row-level cleaning, splitting and reports over the raw labelled readings.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.functions import cleaning as C
from frostguard.operators import readings as R
from frostguard.operators.split import keyed_split_assignment, random_split_keyless as keyless
from frostguard.plans.prepare import prepared_readings
from frostguard.sources.tables import fridge_readings

_ID = ("reading_id", "ingested_at")


def trim_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and label text without outer U+0020 spaces, one row per reading row."""
    return fridge_readings(spark, tables_dir).select(
        *_ID, *[C.trim_spaces(c).alias(c) for c in ("temp_condition", "type", "label")]
    )


def concat_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and time text joined by one space, NULL parts skipped."""
    return fridge_readings(spark, tables_dir).select(
        *_ID, C.concat_date_time("date", "time").alias("datetime_text")
    )


def parse_reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parsed UTC timestamp and epoch seconds; NULL for malformed text."""
    ts = C.parse_reading_time(C.concat_date_time("date", "time"))
    return fridge_readings(spark, tables_dir).select(
        *_ID, ts.alias("timestamp"), F.unix_seconds(ts).alias("epoch_seconds")
    )


def reading_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = C.concat_date_time("date", "time")
    return fridge_readings(spark, tables_dir).select(
        *_ID, C.reading_hour(text, C.parse_reading_time(text)).alias("hour")
    )


def reading_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = C.concat_date_time("date", "time")
    return fridge_readings(spark, tables_dir).select(
        *_ID, C.reading_minute(text, C.parse_reading_time(text)).alias("minute")
    )


def log_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fridge_readings(spark, tables_dir).select(
        *_ID, "fridge_temperature", C.log_temperature("fridge_temperature").alias("fridge_temperature_log")
    )


def cast_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fridge_readings(spark, tables_dir).select(
        *_ID, C.trim_spaces("label").alias("label_text"), C.cast_label(C.trim_spaces("label")).alias("label")
    )


CLEAN_COLUMNS = (
    "reading_id",
    "ingested_at",
    "device_id",
    "date",
    "time",
    "fridge_temperature",
    "fridge_temperature_log",
    "temp_condition",
    "type",
    "label",
    "timestamp",
    "hour",
    "minute",
    "valid",
)


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with all row-level cleaning applied and a ``valid`` flag."""
    return C.clean_readings(fridge_readings(spark, tables_dir), keep=CLEAN_COLUMNS)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading id with its hash bucket and split."""
    return keyed_split_assignment(fridge_readings(spark, tables_dir), "reading_id")


def invalid_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that cannot be trained on, with the reason."""
    cleaned = C.clean_readings(fridge_readings(spark, tables_dir))
    return cleaned.withColumn("reason", C.invalid_reason()).where(F.col("reason").isNotNull()).select(
        *_ID, "fridge_temperature", "label_text", "reason"
    )


def prepare_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_readings(fridge_readings(spark, tables_dir))


def split_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.split_class_balance(prepare_rows(spark, tables_dir))


def failure_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.label_rate_by(prepare_rows(spark, tables_dir), "hour").select(
        "hour", "rows", "failures", "failure_share"
    )


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` training rows by reading id (a distributed top-n, not a sort of all rows)."""
    train = prepare_rows(spark, tables_dir).where(F.col("split") == "train")
    return train.orderBy("reading_id", "ingested_at").limit(n).select(
        "reading_id", "timestamp", "fridge_temperature_log", "temp_condition", "type", "label", "ingested_at"
    )


def random_split_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepare_rows(spark, tables_dir).drop("split")
    return keyless(rows, (0.8, 0.2), 42).select("reading_id", "ingested_at", "split")


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw row; (reading_id, ingested_at) identifies copies."""
    return R.dedupe_copies(fridge_readings(spark, tables_dir), ["reading_id", "ingested_at"])


def latest_reading_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_versions(fridge_readings(spark, tables_dir), "reading_id", "ingested_at")


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quality_report(fridge_readings(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.arrival_lateness(fridge_readings(spark, tables_dir), "ingested_at")


def device_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, failures and failure share per device over the prepared readings.

    Devices with many readings are counted by partial aggregates in every
    task before the shuffle, so the busiest unit never lands whole in one task.
    """
    return R.label_rate_by(prepare_rows(spark, tables_dir), "device_id").select(
        "device_id", "rows", "failures", "failure_share"
    )


def temperature_drift_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and reading day: readings, mean and sample spread of log temperature.

    Uses the rows the forest trains on (both splits).  A drifting sensor shows
    as a moving mean or a widening spread before failures are labelled.  The
    aggregation is partial per task, so the busiest device is never gathered
    whole in one task.
    """
    rows = prepare_rows(spark, tables_dir)
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return rows.groupBy("device_id", utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("fridge_temperature_log").alias("mean_log_temperature"),
        F.stddev_samp("fridge_temperature_log").alias("sd_log_temperature"),
    )
