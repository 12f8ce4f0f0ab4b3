"""Prepare raw labelled readings for training.

One scan of the raw table is cleaned, tagged train / test / quarantine and
written once as Parquet partitioned by that outcome, so later steps read
just the folder they need.  Vocabularies are fitted on every input row of
the written table and saved with the feature vector stage as one Spark ML
pipeline.  Every output is replaced on a rerun, so a stopped job is simply
started again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.config import CATEGORY_COLUMNS, SPLIT, SplitSettings
from frostguard.functions.cleaning import clean_readings, invalid_reason
from frostguard.operators.features import feature_stages, require_columns
from frostguard.operators.split import random_split_keyless, tag_split
from frostguard.operators.vocabulary import encoder_from_vocabulary, fit_vocabulary
from frostguard.sources.csv_files import read_readings_csv
from frostguard.sources.schemas import FRIDGE_READINGS, PREPARED_COLUMNS, PREPARED_READINGS

# Stored rows: the prepared columns plus the trimmed label text, the reason a
# row was quarantined and the outcome folder it lives in.
STORED_ROWS = T.StructType(
    PREPARED_READINGS.fields
    + [
        T.StructField("label_text", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

VOCABULARY = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("index", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class PreparedPaths:
    """Where one prepare run keeps its outputs."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def vocabulary(self) -> str:
        return f"{self.root}/vocabulary"

    @property
    def feature_stages(self) -> str:
        return f"{self.root}/feature_stages"


def tagged_rows(readings: DataFrame, split: SplitSettings = SPLIT, keyed: bool = True) -> DataFrame:
    """Cleaned rows with ``split``, ``reason`` and ``outcome`` (train, test or quarantine).

    ``keyed`` splits by the hash of ``reading_id``; without a usable key the
    seeded keyless split is used instead.
    """
    if keyed:
        cleaned = tag_split(clean_readings(readings), "reading_id", split)
    else:
        weights = (split.train_weight, 1.0 - split.train_weight)
        cleaned = random_split_keyless(clean_readings(readings), weights, split.seed)
    reason = invalid_reason("label", "fridge_temperature_log")
    return cleaned.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.col("split")).otherwise(F.lit("quarantine"))
    ).select(*[f.name for f in STORED_ROWS.fields])


def prepared_readings(readings: DataFrame, split: SplitSettings = SPLIT) -> DataFrame:
    """The rows prepare returns, computed lazily: valid rows of both splits."""
    return tagged_rows(readings, split).where(F.col("reason").isNull()).select(*PREPARED_COLUMNS)


def vocabulary_input(rows: DataFrame) -> DataFrame:
    """The trimmed category texts the vocabularies are fitted on."""
    return rows.select("temp_condition", "type", F.col("label_text").alias("label"))


def fit_all_rows_vocabulary(readings: DataFrame) -> DataFrame:
    """Vocabularies of trimmed temp_condition, type and label over every reading."""
    return fit_vocabulary(readings, CATEGORY_COLUMNS, trim=True)


def run_prepare(
    spark: SparkSession, readings: DataFrame, out_dir: str, split: SplitSettings = SPLIT, keyed: bool = True
) -> PreparedPaths:
    """Write the tagged rows, the vocabulary table and the fitted feature stages."""
    require_columns(readings, [f.name for f in FRIDGE_READINGS.fields], "prepare")
    paths = PreparedPaths(out_dir)
    tagged_rows(readings, split, keyed).write.mode("overwrite").partitionBy("outcome").parquet(paths.rows)
    stored = read_rows(spark, paths)
    fit_vocabulary(vocabulary_input(stored), CATEGORY_COLUMNS, trim=False).write.mode("overwrite").parquet(
        paths.vocabulary
    )
    encoder = encoder_from_vocabulary(read_vocabulary(spark, paths), CATEGORY_COLUMNS, "keep")
    feature_stages(encoder).write().overwrite().save(paths.feature_stages)
    return paths


def prepare_from_csv(
    spark: SparkSession, csv_path: str, out_dir: str, split: SplitSettings = SPLIT, multi_line: bool = True
) -> PreparedPaths:
    """Prepare raw readings CSV (header row, any column order, optional reading_id).

    Turn ``multi_line`` off for exports without line breaks inside fields: long files are then read in parallel.
    """
    readings = read_readings_csv(spark, csv_path, FRIDGE_READINGS, multi_line=multi_line)
    keyed = "reading_id" in spark.read.options(header=True).csv(csv_path).columns
    return run_prepare(spark, readings, out_dir, split, keyed)


def read_rows(spark: SparkSession, paths: PreparedPaths) -> DataFrame:
    return spark.read.schema(STORED_ROWS).parquet(paths.rows)


def read_split(spark: SparkSession, paths: PreparedPaths, split: str) -> DataFrame:
    """Prepared rows of one split; the outcome filter prunes to that folder."""
    return read_rows(spark, paths).where(F.col("outcome") == split).select(*PREPARED_COLUMNS)


def read_prepared(spark: SparkSession, paths: PreparedPaths) -> DataFrame:
    return read_rows(spark, paths).where(F.col("outcome").isin("train", "test")).select(*PREPARED_COLUMNS)


def read_quarantine(spark: SparkSession, paths: PreparedPaths) -> DataFrame:
    return read_rows(spark, paths).where(F.col("outcome") == "quarantine")


def read_vocabulary(spark: SparkSession, paths: PreparedPaths) -> DataFrame:
    return spark.read.schema(VOCABULARY).parquet(paths.vocabulary)


def load_feature_stages(paths: PreparedPaths) -> PipelineModel:
    return PipelineModel.load(paths.feature_stages)
