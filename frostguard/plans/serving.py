"""Which model is in service, and replacing it by a better one.

Every model keeps its own path.  A log tells which ones went into service, and
its newest row is the serving model.  A row is one file that appears whole or
not at all, so a switch is one step: a job stopped before it leaves the old
model in service.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.config import FOREST, ForestSettings
from frostguard.operators.forest import correct, train_forest
from frostguard.plans.prepare import PreparedPaths, load_feature_stages, read_split, run_prepare
from frostguard.plans.scoring import load_model
from frostguard.plans.training import save_model
from frostguard.sources.tables import fridge_readings, read_or_empty
from frostguard.workspace import job_dir

SERVICE_LOG = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("since", T.TimestampType()),
    ]
)

COMPARISON = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("correct_rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("serving", T.BooleanType()),
    ]
)


def serving_model(spark: SparkSession, service_log: str) -> dict | None:
    """The log row of the model in service, or None."""
    log = read_or_empty(spark, service_log, SERVICE_LOG)
    row = log.orderBy(F.desc("version"), F.desc("since"), "model_path").first()
    return row.asDict() if row else None


def put_into_service(spark: SparkSession, service_log: str, model_path: str, train_rows: int) -> None:
    """Switch to a saved model, in one step."""
    before = serving_model(spark, service_log)
    version = before["version"] + 1 if before else 1
    row = spark.createDataFrame([(version, model_path, train_rows, datetime.now(timezone.utc))], SERVICE_LOG)
    row.coalesce(1).write.mode("append").parquet(service_log)


def retrain(
    spark: SparkSession, paths: PreparedPaths, root: str, train: DataFrame, settings: ForestSettings = FOREST
) -> DataFrame:
    """Train a candidate on ``train`` and let it serve if it gets more test rows right than the serving model.

    On a tie the old model stays; where none serves, the candidate enters
    service.  Returns one row per model with its test result and whether it
    serves from now on.  Without training rows nothing changes and no row is
    returned.
    """
    train_rows = train.count()
    if not train_rows:
        return spark.createDataFrame([], COMPARISON)
    service_log = f"{root}/service_log"
    stages = load_feature_stages(paths)
    candidate_path = f"{root}/models/{uuid.uuid4().hex}"
    save_model(train_forest(stages.transform(train), settings), candidate_path)
    current = serving_model(spark, service_log)
    models = {"candidate": (candidate_path, train_rows)}
    if current:
        models["current"] = (current["model_path"], current["train_rows"])
    scored = stages.transform(read_split(spark, paths, "test")).select("features", "label")
    for name, (path, _) in models.items():
        forest = load_model(path).setPredictionCol(name).setProbabilityCol(f"{name}_p").setRawPredictionCol(f"{name}_raw")
        scored = forest.transform(scored)
    right = scored.agg(F.count("*").alias("n"), *[F.count_if(correct(prediction=name)).alias(name) for name in models]).first()
    better = current is None or right["candidate"] > right["current"]
    if better:
        put_into_service(spark, service_log, candidate_path, train_rows)
    return spark.createDataFrame(
        [
            (name, rows, right["n"], right[name], right[name] / right["n"] if right["n"] else None, better == (name == "candidate"))
            for name, (_, rows) in models.items()
        ],
        COMPARISON,
    )


def promote_better_model(
    spark: SparkSession, tables_dir: str, first_until: str = "2025-05-01 00:00:00", out_dir: str | None = None
) -> DataFrame:
    """Train on the readings that came in before ``first_until``, then on all, and keep the better model in service.

    Returns the comparison of the second training.
    """
    root = out_dir or job_dir(spark, "promote_better_model")
    paths = run_prepare(spark, fridge_readings(spark, tables_dir), f"{root}/prepared")
    train = read_split(spark, paths, "train")
    retrain(spark, paths, root, train.where(F.col("ingested_at") < F.lit(first_until).cast("timestamp_ntz")))
    return retrain(spark, paths, root, train)
