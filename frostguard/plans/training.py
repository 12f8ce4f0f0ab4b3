"""Train and evaluate the failure forest, optionally recording the run.

Training reads the prepared splits and the saved feature stages, fits
Spark ML's random forest (tree statistics are aggregated on executors level
by level), replaces the saved model and evaluates it on the test split in
one aggregation.  A tracked run saves its model under a path of its own and
appends its record to a Parquet run table only after the save succeeded.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.config import FOREST, ForestSettings
from frostguard.operators.forest import correct, train_forest
from frostguard.plans.prepare import PreparedPaths, load_feature_stages, read_prepared, read_split
from frostguard.sources.schemas import RUN_RECORD


@dataclass
class TrainedForest:
    model: RandomForestClassificationModel
    stages: PipelineModel
    model_path: str


def fit_on_prepared(spark: SparkSession, paths: PreparedPaths, settings: ForestSettings = FOREST) -> tuple[RandomForestClassificationModel, PipelineModel]:
    stages = load_feature_stages(paths)
    train = stages.transform(read_split(spark, paths, "train"))
    return train_forest(train, settings), stages


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    """Replace whatever model ``path`` held."""
    model.write().overwrite().save(path)


def evaluation(spark: SparkSession, paths: PreparedPaths, stages: PipelineModel, model: RandomForestClassificationModel) -> DataFrame:
    """One row: train_rows, test_rows, correct_rows, accuracy, num_trees, max_depth.

    Both splits are scored in one pass and counted with conditional
    aggregates, so there is one scan and one tiny final aggregation.
    """
    scored = model.transform(stages.transform(read_prepared(spark, paths)))
    is_test = F.col("split") == "test"
    counts = scored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & correct()).alias("correct_rows"),
    )
    return counts.select(
        "train_rows",
        "test_rows",
        "correct_rows",
        (F.col("correct_rows") / F.col("test_rows")).cast("double").alias("accuracy"),
        F.lit(model.getNumTrees).cast("int").alias("num_trees"),
        F.lit(model.getMaxDepth()).cast("int").alias("max_depth"),
    )


def run_training(
    spark: SparkSession, paths: PreparedPaths, model_path: str, settings: ForestSettings = FOREST
) -> tuple[TrainedForest, DataFrame]:
    """Fit, save (replacing the earlier model) and evaluate; returns the model and metrics."""
    model, stages = fit_on_prepared(spark, paths, settings)
    save_model(model, model_path)
    return TrainedForest(model, stages, model_path), evaluation(spark, paths, stages, model)


def run_tracked_training(
    spark: SparkSession,
    paths: PreparedPaths,
    runs_path: str,
    models_root: str,
    settings: ForestSettings = FOREST,
) -> tuple[TrainedForest, DataFrame]:
    """Train under a new run id, save the model at its own path, then append the run record.

    Returns the trained forest and the appended record as read from the run table.
    """
    run_id = uuid.uuid4().hex
    model_path = f"{models_root}/{run_id}/forest"
    model, stages = fit_on_prepared(spark, paths, settings)
    save_model(model, model_path)
    finished_at = datetime.now(timezone.utc)
    metrics = evaluation(spark, paths, stages, model).first()
    record = spark.createDataFrame(
        [
            (
                run_id,
                finished_at,
                int(model.getNumTrees),
                int(model.getMaxDepth()),
                float(metrics["accuracy"]) if metrics["accuracy"] is not None else None,
                int(metrics["test_rows"]),
                model_path,
            )
        ],
        RUN_RECORD,
    )
    record.write.mode("append").parquet(runs_path)
    appended = read_runs(spark, runs_path).where(F.col("run_id") == run_id)
    return TrainedForest(model, stages, model_path), appended


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    return spark.read.schema(RUN_RECORD).parquet(runs_path)


def newest_recorded_run(spark: SparkSession, runs_path: str) -> dict:
    """The run table's newest record by finished_at, ties to the greater run_id."""
    row = (
        read_runs(spark, runs_path)
        .orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
        .limit(1)
        .first()
    )
    if row is None:
        raise ValueError(f"no runs recorded in {runs_path}")
    return row.asDict()
