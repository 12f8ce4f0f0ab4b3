"""Tests of the forest on readings it never saw: later months, other folds, and scores taken as probabilities."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.config import DEFAULT_FEATURES, SPLIT
from frostguard.operators import forest as M
from frostguard.operators.features import assembler
from frostguard.operators.readings import latest_versions
from frostguard.operators.split import split_bucket
from frostguard.plans.cleaning import prepare_rows
from frostguard.workspace import job_dir

MONTHS = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("correct_rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)


def _vectors(rows: DataFrame) -> DataFrame:
    return assembler(DEFAULT_FEATURES).transform(rows)


def later_months(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """For each month but the first, how a forest trained on all earlier months does on it.

    ``rows`` are prepared readings.  Months are those of ``timestamp`` in UTC;
    rows without one take no part.  Later rows never change an earlier
    month's result.  With fewer than two months there are no rows.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    dated = rows.where(F.col("timestamp").isNotNull()).select(
        "reading_id", "ingested_at", *DEFAULT_FEATURES, "label", F.trunc(day, "month").alias("month")
    )
    counts = sorted((r["month"], r["n"]) for r in dated.groupBy("month").agg(F.count("*").alias("n")).collect())
    results, earlier = [], 0
    for month, count in counts:
        if earlier:
            train = M.repeatable(dated.where(F.col("month") < F.lit(month)), earlier, "reading_id", "ingested_at", *DEFAULT_FEATURES, "label")
            model = M.train_forest(_vectors(train))
            found = M.accuracy_row(model.transform(_vectors(dated.where(F.col("month") == F.lit(month))))).first()
            results.append((month, earlier, *found))
        earlier += count
    return spark.createDataFrame(results, MONTHS)


def accuracy_on_later_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the forest does each month when it knows the months before only."""
    return later_months(spark, _stored(spark, prepare_rows(spark, tables_dir), "accuracy_on_later_months"))


def _stored(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """The columns that the forest's tests need, written once, as several trainings read them."""
    path = f"{job_dir(spark, job)}/readings"
    rows.select("reading_id", "ingested_at", "timestamp", *DEFAULT_FEATURES, "label").write.parquet(path)
    return spark.read.parquet(path)


def _own_label_probability(scored: DataFrame) -> Column:
    p = vector_to_array("probability")
    return F.when(F.col("label") == 1, p[1]).otherwise(p[0])


def doubtful_labels(rows: DataFrame, folds: int = 5, below: float = 0.1) -> DataFrame:
    """How probable each reading's label is to a forest that was trained on the other folds.

    ``rows`` are prepared readings, one per reading_id.  A reading's fold
    depends on its id alone.  Returns reading_id, fold, label,
    label_probability and ``suspect``, true below the given probability.
    Folds whose other folds hold no rows are left out.
    """
    size = -(-SPLIT.buckets // folds)
    dealt = _vectors(rows.withColumn("fold", F.floor(split_bucket("reading_id") / size).cast("int"))).select(
        "reading_id", "fold", "label", "features"
    )
    present = sorted(r["fold"] for r in dealt.select("fold").distinct().collect())
    scored = [
        M.train_forest(dealt.where(F.col("fold") != fold)).transform(dealt.where(F.col("fold") == fold))
        for fold in present if len(present) > 1
    ]
    if not scored:
        return dealt.limit(0).select("reading_id", "fold", "label", F.lit(0.0).alias("label_probability"), F.lit(False).alias("suspect"))
    out = scored[0]
    for more in scored[1:]:
        out = out.unionByName(more)
    probability = _own_label_probability(out)
    return out.select(
        "reading_id", "fold", "label", probability.alias("label_probability"), (probability < below).alias("suspect")
    )


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose label contradicts what the forest learned from others; a list of them is written for review."""
    newest = latest_versions(prepare_rows(spark, tables_dir))
    found = doubtful_labels(_stored(spark, newest, "suspect_labels"))
    path = f"{job_dir(spark, 'suspect_labels')}/all"
    found.write.parquet(path)
    written = spark.read.parquet(path)
    written.where("suspect").write.parquet(f"{path}_suspects")
    return written


def calibrate(forest: RandomForestClassificationModel, rows: DataFrame) -> PipelineModel:
    """The forest followed by the non-decreasing curve that turns its scores into observed failure shares.

    The curve fits the labels of ``rows`` with the least squared error.  A
    forest has few distinct scores, so the rows are added up per score first.
    Without rows the forest is returned alone.
    """
    scores = forest.transform(rows).groupBy(vector_to_array("probability")[1].alias("score")).agg(
        F.avg("label").alias("share"), F.count("*").cast("double").alias("n")
    )
    points = scores.select(array_to_vector(F.array(1 - F.col("score"), F.col("score"))).alias("probability"), "share", "n").persist()
    try:
        if points.isEmpty():
            return PipelineModel(stages=[forest])
        curve = IsotonicRegression(
            featuresCol="probability", featureIndex=1, labelCol="share", weightCol="n", predictionCol="failure_probability"
        ).fit(points)
    finally:
        points.unpersist()
    return PipelineModel(stages=[forest, curve])


def calibrated_failure_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure probabilities that can be taken at their word, for the readings the forest wasn't trained on.

    Three parts by the hash of the reading's id: the forest is trained on
    'fit', its scores are compared with the labels of 'calibrate', and 'test'
    shows how good the probabilities are.  Forest and curve are saved as one
    model.
    """
    bucket = split_bucket("reading_id")
    part = F.when(bucket < 6000, "fit").when(bucket < SPLIT.train_buckets, "calibrate").otherwise("test")
    rows = _vectors(_stored(spark, prepare_rows(spark, tables_dir), "calibrated_failure_probability")).withColumn("part", part)
    fit = rows.where("part = 'fit'")
    out = "reading_id long, part string, label int, forest_probability double, failure_probability double"
    if fit.isEmpty():
        return spark.createDataFrame([], out)
    path = f"{job_dir(spark, 'calibrated_failure_probability')}/model"
    calibrate(M.train_forest(fit), rows.where("part = 'calibrate'")).write().save(path)
    scored = PipelineModel.load(path).transform(rows.where("part != 'fit'"))
    score = vector_to_array("probability")[1]
    calibrated = F.col("failure_probability") if "failure_probability" in scored.columns else score
    return scored.select(
        "reading_id", "part", "label", score.alias("forest_probability"), calibrated.alias("failure_probability")
    )
