"""Explicit schemas for every table the jobs read, so no job infers types."""

from __future__ import annotations

from pyspark.sql import types as T

FRIDGE_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("fridge_temperature", T.DoubleType()),
        T.StructField("temp_condition", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("meta", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

INCOMING_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("fridge_temperature", T.DoubleType()),
        T.StructField("temp_condition", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

READING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

TRAINING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)

# Rows of a prepared split, in the order the prepare job writes them.
PREPARED_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("fridge_temperature", T.DoubleType()),
        T.StructField("fridge_temperature_log", T.DoubleType()),
        T.StructField("temp_condition", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("meta", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

PREPARED_COLUMNS = tuple(f.name for f in PREPARED_READINGS.fields)

# A record of one tracked training run.
RUN_RECORD = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("model_path", T.StringType()),
    ]
)

TABLES = {
    "fridge_readings": FRIDGE_READINGS,
    "incoming_readings": INCOMING_READINGS,
    "reading_lines": READING_LINES,
    "training_runs": TRAINING_RUNS,
}
