"""Streaming jobs over the source tables, each run until the available input is consumed.

A job started again with the same ``out_dir`` goes on where it stopped;
without one, each call starts a new job in a folder of its own.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from frostguard.plans.prepare import run_prepare
from frostguard.plans.scoring import load_model
from frostguard.plans.training import run_training
from frostguard.sources.tables import fridge_readings
from frostguard.streaming.dedupe import dedupe_stream
from frostguard.streaming.ingest import ingest_stream
from frostguard.streaming.scoring import score_stream
from frostguard.streaming.silence import silence_stream
from frostguard.streaming.upsert import upsert_stream
from frostguard.workspace import job_dir


def table_source(tables_dir: str, name: str) -> str:
    """A table as a stream's source, whether it is one file or a folder of part files.

    The brackets make it a pattern, which is how a stream accepts a single file.
    """
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def stream_score_incoming(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the labelled readings, then score incoming readings as a stream."""
    root = out_dir or job_dir(spark, "stream_score_incoming")
    paths = run_prepare(spark, fridge_readings(spark, tables_dir), f"{root}/prepared")
    trained, _ = run_training(spark, paths, f"{root}/model")
    stages = PipelineModel.load(paths.feature_stages)
    model = load_model(trained.model_path)
    return score_stream(spark, table_source(tables_dir, "incoming_readings"), stages, model, f"{root}/stream")


def stream_ingest_reading_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or job_dir(spark, "stream_ingest_reading_files")
    readings, _ = ingest_stream(spark, table_source(tables_dir, "reading_lines"), root)
    return readings


def stream_dedupe_incoming(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or job_dir(spark, "stream_dedupe_incoming")
    return dedupe_stream(spark, table_source(tables_dir, "incoming_readings"), root)


def silent_devices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fridges that sent nothing for over a day while others did, and when they came back."""
    root = out_dir or job_dir(spark, "silent_devices")
    return silence_stream(spark, table_source(tables_dir, "incoming_readings"), root)


def stream_upsert_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or job_dir(spark, "stream_upsert_readings")
    return upsert_stream(spark, table_source(tables_dir, "fridge_readings"), root)
