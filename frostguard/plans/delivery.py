"""Scoring jobs and the storage round trips of prepared rows and predictions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.operators.readings import first_arrivals
from frostguard.plans.cleaning import prepare_rows
from frostguard.plans.prepare import PreparedPaths, read_prepared, read_split, run_prepare
from frostguard.plans.scoring import load_model, run_batch_score, run_score_incoming, score, score_drift, score_raw
from frostguard.plans.training import run_training
from frostguard.sources.csv_files import read_csv, write_csv, write_keyed_predictions
from frostguard.sources.schemas import PREPARED_COLUMNS, PREPARED_READINGS
from frostguard.sources.tables import fridge_readings, incoming_readings
from frostguard.workspace import job_dir

PREDICTIONS = T.StructType(
    [T.StructField("reading_id", T.LongType()), T.StructField("prediction", T.DoubleType())]
)


def failure_flow(spark: SparkSession, readings: DataFrame, root: str) -> tuple[PreparedPaths, str, DataFrame]:
    """Prepare, train and batch-score in order; each step finishes and writes before the next.

    Every step replaces its own outputs under ``root``, so starting the
    whole flow again after a stop leaves nothing of the stopped attempt.
    """
    paths = run_prepare(spark, readings, f"{root}/prepared")
    model_path = f"{root}/model"
    run_training(spark, paths, model_path)
    scores = run_batch_score(spark, paths, model_path, f"{root}/predictions")
    return paths, model_path, scores


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the prepared test rows with the stored stages and model; returns the written rows."""
    _, _, scores = failure_flow(spark, fridge_readings(spark, tables_dir), job_dir(spark, "batch_score"))
    return scores


def end_to_end_failure_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw labelled readings to written predictions for the held-out readings, in one job.

    A rerun with the same ``out_dir`` replaces what a stopped run left there.
    """
    root = out_dir or job_dir(spark, "end_to_end_failure_scoring")
    _, _, scores = failure_flow(spark, fridge_readings(spark, tables_dir), root)
    return scores.select("reading_id", "label", "prediction")


def write_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write batch scores as a keyed prediction table (replacing earlier output) and read it back."""
    root = job_dir(spark, "write_predictions")
    _, _, scores = failure_flow(spark, fridge_readings(spark, tables_dir), root)
    path = f"{root}/keyed_predictions"
    write_keyed_predictions(scores, path, ["reading_id"], ["prediction"])
    return read_csv(spark, path, PREDICTIONS)


def score_incoming_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score new unlabelled readings with the stages and model trained on the labelled ones."""
    root = job_dir(spark, "score_incoming_readings")
    paths = run_prepare(spark, fridge_readings(spark, tables_dir), f"{root}/prepared")
    trained, _ = run_training(spark, paths, f"{root}/model")
    stages = PipelineModel.load(paths.feature_stages)
    model = load_model(trained.model_path)
    return run_score_incoming(spark, incoming_readings(spark, tables_dir), stages, model, f"{root}/incoming")


def daily_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted failures per day of new readings against the training rows, to notice a stale model.

    Each new reading counts once, with its first arrival.
    """
    root = job_dir(spark, "score_drift")
    paths = run_prepare(spark, fridge_readings(spark, tables_dir), f"{root}/prepared")
    trained, _ = run_training(spark, paths, f"{root}/model")
    stages, model = PipelineModel.load(paths.feature_stages), load_model(trained.model_path)
    arrivals = score_raw(stages, model, first_arrivals(incoming_readings(spark, tables_dir)))
    return score_drift(arrivals, score(stages, model, read_split(spark, paths, "train")))


_CSV_DATA = T.StructType([f for f in PREPARED_READINGS.fields if f.name != "split"] + [PREPARED_READINGS["split"]])


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows written as CSV, one folder per split, and read back unchanged."""
    path = f"{job_dir(spark, 'csv_roundtrip')}/prepared_csv"
    write_csv(prepare_rows(spark, tables_dir), path, partition_by=["split"])
    return read_csv(spark, path, _CSV_DATA).select(*PREPARED_COLUMNS)


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows written as Parquet partitioned by split, and read back unchanged."""
    path = f"{job_dir(spark, 'parquet_roundtrip')}/prepared_parquet"
    prepare_rows(spark, tables_dir).write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.schema(_CSV_DATA).parquet(path).select(*PREPARED_COLUMNS)


def prepare_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the prepare job (splits, quarantine, vocabularies, feature stages); returns its rows."""
    paths = run_prepare(spark, fridge_readings(spark, tables_dir), f"{job_dir(spark, 'prepare_readings')}/prepared")
    return read_prepared(spark, paths)
