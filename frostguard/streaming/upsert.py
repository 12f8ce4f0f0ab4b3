"""Merge arriving readings and corrections into a table keyed by reading id; the newest version wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostguard.operators.readings import latest_versions
from frostguard.sources.schemas import FRIDGE_READINGS
from frostguard.streaming.merged_table import change_table, read_table
from frostguard.streaming.sinks import run_available


def newest(rows: DataFrame) -> DataFrame:
    return latest_versions(rows).drop("versions")


def keyed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed readings table as the last batch left it."""
    return read_table(spark, f"{out_dir}/table", FRIDGE_READINGS, newest)


def merge_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    change_table(batch, batch_id, f"{out_dir}/table", newest)


def upsert_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the upsert stream over everything available; returns the keyed table."""
    reader = spark.readStream.schema(FRIDGE_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).writeStream
        .foreachBatch(lambda batch, batch_id: merge_batch(batch, batch_id, out_dir))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return keyed_table(spark, out_dir)
