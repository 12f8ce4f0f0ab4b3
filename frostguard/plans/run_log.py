"""Queries over the append-only training run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostguard.operators import runs as RU
from frostguard.sources.tables import training_runs


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.run_history(training_runs(spark, tables_dir))


def latest_training_run(spark: SparkSession, tables_dir: str, experiment: str = RU.EXPERIMENT) -> DataFrame:
    candidates = RU.finished_candidates(training_runs(spark, tables_dir), experiment)
    return RU.newest_run(candidates).select(
        "run_id", "finished_at", "num_trees", "max_depth", "accuracy", "model_path"
    )


def best_run_per_setting(spark: SparkSession, tables_dir: str, experiment: str = RU.EXPERIMENT) -> DataFrame:
    candidates = RU.finished_candidates(training_runs(spark, tables_dir), experiment, need_accuracy=True)
    return RU.best_run_per_setting(candidates)
