"""Category vocabularies, feature vectors and the saved feature stages."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.config import CATEGORY_COLUMNS, DEFAULT_FEATURES
from frostguard.functions.cleaning import clean_readings
from frostguard.operators import features as FE
from frostguard.operators import vocabulary as V
from frostguard.plans.cleaning import prepare_rows
from frostguard.sources.tables import fridge_readings, incoming_readings
from frostguard.workspace import job_dir

INDEX_COLUMNS = tuple(f"{c}_index" for c in CATEGORY_COLUMNS)


def category_index_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts and indexes of trimmed categories over all readings."""
    return V.fit_vocabulary(fridge_readings(spark, tables_dir), CATEGORY_COLUMNS)


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.vocabulary_arrays(category_index_fit(spark, tables_dir), CATEGORY_COLUMNS)


def train_only_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabularies fitted on the training rows alone, so nothing leaks from test or new rows."""
    train = prepare_rows(spark, tables_dir).where(F.col("split") == "train")
    return V.fit_vocabulary(train, CATEGORY_COLUMNS)


def all_rows_encoder(spark: SparkSession, tables_dir: str):
    return V.encoder_from_vocabulary(category_index_fit(spark, tables_dir), CATEGORY_COLUMNS, "keep")


def category_index_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoder = all_rows_encoder(spark, tables_dir)
    return encoder.transform(prepare_rows(spark, tables_dir)).select(
        "reading_id", "ingested_at", "split", *INDEX_COLUMNS
    )


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming category values the training vocabulary has never seen."""
    vocab = train_only_vocabulary(spark, tables_dir)
    return V.unseen_values(incoming_readings(spark, tables_dir), vocab, ("temp_condition", "type"))


def approx_vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.approx_distinct_values(fridge_readings(spark, tables_dir), CATEGORY_COLUMNS)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays of the cleaned rows the forest can use."""
    cleaned = clean_readings(fridge_readings(spark, tables_dir))
    return FE.assemble_array(cleaned, DEFAULT_FEATURES).select("reading_id", "ingested_at", "features")


def standard_scale_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log temperature divided by its training standard deviation, not centred."""
    rows = prepare_rows(spark, tables_dir)
    sd = FE.sample_stddev(rows.where(F.col("split") == "train"), "fridge_temperature_log")
    return rows.select(
        "reading_id",
        "split",
        "fridge_temperature_log",
        FE.scale_without_centring("fridge_temperature_log", sd).cast("double").alias("scaled"),
    )


def temperature_bin_edges(spark: SparkSession, tables_dir: str, bins: int = 32) -> DataFrame:
    train = prepare_rows(spark, tables_dir).where(F.col("split") == "train")
    return FE.quantile_edges(train, "fridge_temperature_log", bins)


def fitted_feature_stages(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Encoders fitted on all readings followed by the feature vector stage."""
    return FE.feature_stages(all_rows_encoder(spark, tables_dir), DEFAULT_FEATURES)


def _stage_output(stages: PipelineModel, rows: DataFrame) -> DataFrame:
    return stages.transform(rows).select(
        "reading_id", "split", *INDEX_COLUMNS, vector_to_array("features")[0].alias("feature_0")
    )


def feature_stages_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage_output(fitted_feature_stages(spark, tables_dir), prepare_rows(spark, tables_dir))


def feature_stages_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted stages (replacing the path), load them and apply the loaded copy."""
    path = f"{job_dir(spark, 'feature_stages_roundtrip')}/feature_stages"
    fitted_feature_stages(spark, tables_dir).write().overwrite().save(path)
    return _stage_output(PipelineModel.load(path), prepare_rows(spark, tables_dir))
