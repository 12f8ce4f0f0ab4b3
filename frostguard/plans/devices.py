"""What staff need to know about each fridge: incidents, warnings, and temperatures out of its usual range."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.functions.cleaning import clean_readings, is_finite
from frostguard.operators import forest as M
from frostguard.operators import incidents, ranges
from frostguard.operators.features import assembler
from frostguard.operators.readings import first_arrivals, latest_versions
from frostguard.operators.recent import DAY, with_day_around
from frostguard.plans.cleaning import prepare_rows
from frostguard.plans.prepare import run_prepare
from frostguard.plans.scoring import load_model, score_raw
from frostguard.plans.training import run_training, save_model
from frostguard.sources.tables import fridge_readings, incoming_readings
from frostguard.workspace import job_dir

WARNING_FEATURES = ("fridge_temperature_log", "mean_log_24h")


def failure_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of predicted failures per fridge, with their begin, length and recovery.

    Each new reading counts once, with its first arrival; those without a
    device, a time or a prediction are left out.
    """
    root = job_dir(spark, "failure_incidents")
    paths = run_prepare(spark, fridge_readings(spark, tables_dir), f"{root}/prepared")
    trained, _ = run_training(spark, paths, f"{root}/model")
    stages, model = PipelineModel.load(paths.feature_stages), load_model(trained.model_path)
    scored = score_raw(stages, model, first_arrivals(incoming_readings(spark, tables_dir)))
    known = scored.where("device_id IS NOT NULL AND timestamp IS NOT NULL AND prediction IS NOT NULL")
    return incidents.failure_incidents(
        known.select("device_id", "reading_id", "timestamp", (F.col("prediction") == 1.0).alias("failed"))
    )


def labelled_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of each prepared reading that has a device and a time."""
    columns = ["reading_id", "device_id", "timestamp", "fridge_temperature_log", "label", "split", "ingested_at"]
    rows = latest_versions(prepare_rows(spark, tables_dir).select(*columns))
    return rows.where("device_id IS NOT NULL AND timestamp IS NOT NULL").drop("versions", "ingested_at")


def early_warning_examples(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The labelled history with each reading's last and next day, stored under ``root``."""
    labelled_history(spark, tables_dir).write.parquet(f"{root}/history")
    history = spark.read.parquet(f"{root}/history")
    with_day_around(history, history).write.parquet(f"{root}/examples")
    return spark.read.parquet(f"{root}/examples")


def train_early_warning(examples: DataFrame, root: str) -> tuple[RandomForestClassificationModel | None, DataFrame]:
    """Learn from a fridge's last day whether it fails in the next; saves the model under ``root``.

    Returns the model as loaded back and the readings it can be judged by:
    those whose next day is fully known.  Without training readings there is no model.
    """
    latest = examples.agg(F.max(F.unix_seconds("timestamp")).alias("t")).first()["t"]
    known = examples.where(F.unix_seconds("timestamp") <= F.lit(latest) - DAY)
    train = known.where("split = 'train'")
    count = train.count()
    if not count:
        return None, known
    vectors = assembler(WARNING_FEATURES).transform(M.repeatable(train, count, "reading_id"))
    model = M.train_forest(vectors, label_col="fails_next_day")
    save_model(model, f"{root}/early_warning")
    return load_model(f"{root}/early_warning"), known


def early_failure_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For held-out readings, whether their fridge will report a failure within a day, and whether it did."""
    root = job_dir(spark, "early_failure_warning")
    model, known = train_early_warning(early_warning_examples(spark, tables_dir, root), root)
    columns = ["reading_id", "device_id", "timestamp", *WARNING_FEATURES, "fails_next_day", "prediction"]
    if model is None:
        return known.withColumn("prediction", F.lit(None).cast("double")).limit(0).select(*columns)
    return model.transform(assembler(WARNING_FEATURES).transform(known.where("split = 'test'"))).select(*columns)


def failure_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fridge with new readings, how probable a failure within the next day is.

    The newest reading of each fridge is judged by the early-warning model.
    The day before it also covers labelled readings.  Readings without a
    device, a time or a usable temperature are left out.  The list is written
    anew each time.
    """
    root = job_dir(spark, "failure_watchlist")
    labelled = early_warning_examples(spark, tables_dir, root)
    model, _ = train_early_warning(labelled, root)
    arrived = clean_readings(first_arrivals(incoming_readings(spark, tables_dir)))
    fine = arrived.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & is_finite("fridge_temperature_log"))
    new = fine.select("device_id", "reading_id", "timestamp", "fridge_temperature_log")
    newest = new.groupBy("device_id").agg(F.max(F.struct("timestamp", "reading_id", "fridge_temperature_log")).alias("r")).select("device_id", "r.*")
    # Only the last day before the newest reading matters, and one row per fridge asks for it.
    until = newest.select("device_id", F.col("timestamp").alias("until"))
    last_day = new.unionByName(labelled.select(*new.columns)).join(until, "device_id").where(
        (F.col("timestamp") <= F.col("until")) & (F.unix_seconds("timestamp") >= F.unix_seconds("until") - DAY)
    )
    means = last_day.groupBy("device_id").agg(F.sum(F.col("fridge_temperature_log").cast("decimal(28,17)")).alias("s"), F.count("*").alias("n"))
    rows = newest.join(means, "device_id").withColumn("mean_log_24h", F.col("s").cast("double") / F.col("n"))
    columns = ["device_id", "reading_id", "timestamp", *WARNING_FEATURES]
    if model is None:
        nothing = F.lit(None).cast("double")
        return rows.select(*columns, nothing.alias("failure_probability"), nothing.alias("prediction"))
    scored = M.class_probabilities(model.transform(assembler(WARNING_FEATURES).transform(rows)))
    scored.select(*columns, F.col("probability_1").alias("failure_probability"), "prediction").write.mode("overwrite").parquet(f"{root}/watchlist")
    return spark.read.parquet(f"{root}/watchlist")


def temperature_outliers_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fridge's usual temperature range before each day, and the day's readings outside it.

    The summaries that later ranges are made from, and the outlying readings
    with their range, are written beside each other.
    """
    root = job_dir(spark, "temperature_outliers")
    cleaned = clean_readings(latest_versions(fridge_readings(spark, tables_dir)).drop("versions", "meta"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / DAY).cast("int"))
    readings = cleaned.where(
        F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & is_finite("fridge_temperature")
    ).select("reading_id", "device_id", day.alias("day"), "fridge_temperature")
    ranges.daily_summaries(readings).write.parquet(f"{root}/summaries")
    bounds = ranges.usual_ranges(spark.read.parquet(f"{root}/summaries"))
    bounds.write.parquet(f"{root}/ranges")
    bounds = spark.read.parquet(f"{root}/ranges")
    ranges.outliers(readings, bounds).write.parquet(f"{root}/outliers")
    return ranges.count_outliers(bounds, spark.read.parquet(f"{root}/outliers"))
