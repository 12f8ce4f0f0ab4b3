"""Landed CSV files: typed ingest with a quarantine, lenient scans and per-file summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.sources import landing as L
from frostguard.sources.tables import reading_lines
from frostguard.workspace import job_dir


@dataclass(frozen=True)
class IngestPaths:
    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"


def run_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> IngestPaths:
    """Parse lines once, write accepted rows and quarantined lines, replacing earlier output.

    One write deals the lines out by outcome, so each is parsed and written once.
    """
    paths = IngestPaths(out_dir)
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    L.accepted_and_quarantined(lines).select(
        *L.READINGS_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason", outcome.alias("outcome")
    ).write.mode("overwrite").partitionBy("outcome").parquet(paths.lines)
    return paths


def read_accepted(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    lines = spark.read.schema(T.StructType([*L.TYPED_READINGS, T.StructField("outcome", T.StringType())]))
    return lines.parquet(paths.lines).where(F.col("outcome") == "accepted").drop("outcome")


def read_quarantined(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    lines = spark.read.schema(T.StructType([*L.QUARANTINE, T.StructField("outcome", T.StringType())]))
    return lines.parquet(paths.lines).where(F.col("outcome") == "quarantined").drop("outcome")


def ingest_reading_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_ingest(spark, reading_lines(spark, tables_dir), job_dir(spark, "ingest_reading_files"))
    return read_accepted(spark, paths)


def csv_scan_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lenient_rows(reading_lines(spark, tables_dir))


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.file_summary(reading_lines(spark, tables_dir))
