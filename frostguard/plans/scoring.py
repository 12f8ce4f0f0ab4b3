"""Score readings with the saved feature stages and forest.

Scoring is a map-only plan: scan, clean, encode, predict, write.  It has no
shuffle and no Python in the row path; the forest runs as JVM expressions.
Rows that cannot be scored go to a quarantine output instead of stopping
the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.functions.cleaning import is_finite
from frostguard.operators.features import require_columns, scoring_stages
from frostguard.operators.forest import class_probabilities
from frostguard.operators.readings import dedupe_copies
from frostguard.plans.prepare import PreparedPaths, read_split
from frostguard.sources.csv_files import read_csv, write_keyed_predictions

BATCH_SCORES = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability_1", T.DoubleType()),
    ]
)

INCOMING_SCORES = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("fridge_temperature_log", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

INCOMING_OUTPUT = [f.name for f in INCOMING_SCORES.fields]


def score(stages: PipelineModel, model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Rows with the forest's class probabilities and predicted class."""
    return class_probabilities(model.transform(stages.transform(rows)))


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def run_batch_score(spark: SparkSession, paths: PreparedPaths, model_path: str, predictions_path: str) -> DataFrame:
    """Load stages and model from storage, score the test split and write keyed predictions."""
    stages = PipelineModel.load(paths.feature_stages)
    model = load_model(model_path)
    scored = score(stages, model, read_split(spark, paths, "test"))
    write_keyed_predictions(scored, predictions_path, ["reading_id"], ["label", "prediction", "probability_1"])
    return read_csv(spark, predictions_path, BATCH_SCORES)


def score_raw(stages: PipelineModel, model: RandomForestClassificationModel, raw: DataFrame) -> DataFrame:
    """Clean and score raw readings, arriving or stored, with the saved feature stages and the forest.

    Rows whose log temperature is not finite get a NULL prediction.
    """
    scored = model.transform(scoring_stages(stages).transform(raw))
    return scored.withColumn(
        "prediction", F.when(is_finite("fridge_temperature_log"), F.col("prediction"))
    )


@dataclass(frozen=True)
class IncomingPaths:
    root: str

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def run_score_incoming(
    spark: SparkSession,
    incoming: DataFrame,
    stages: PipelineModel,
    model: RandomForestClassificationModel,
    out_dir: str,
) -> DataFrame:
    """Clean, score and write keyed predictions and the quarantine; returns the predictions."""
    needed = ["reading_id", "received_at", "date", "time", "fridge_temperature", "temp_condition", "type"]
    require_columns(incoming, needed, "scoring")
    paths = IncomingPaths(out_dir)
    scored = score_raw(stages, model, dedupe_copies(incoming, ["reading_id", "received_at"]))
    scored.select(*INCOMING_OUTPUT).write.mode("overwrite").parquet(paths.predictions)
    predictions = spark.read.schema(INCOMING_SCORES).parquet(paths.predictions)
    predictions.where(F.col("prediction").isNull()).withColumn(
        "reason", F.lit("temperature")
    ).write.mode("overwrite").parquet(paths.quarantine)
    return predictions


def score_drift(first_arrivals: DataFrame, train: DataFrame) -> DataFrame:
    """Share of predicted failures per UTC day of new readings beside that of the training rows.

    Both inputs have ``prediction``; new readings also have ``timestamp``,
    and those without one share a row with day NULL.
    """
    failed = F.count_if(F.col("prediction") == 1.0)
    training = train.agg((failed / F.nullif(F.count("prediction"), F.lit(0))).alias("training_share"))
    days = first_arrivals.groupBy(F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("prediction").alias("scored"), failed.alias("predicted_failures")
    )
    share = F.col("predicted_failures") / F.nullif(F.col("scored"), F.lit(0))
    # One row joins every day.
    return days.withColumn("predicted_share", share).join(F.broadcast(training)).withColumn(
        "drift", F.col("predicted_share") - F.col("training_share")
    )
