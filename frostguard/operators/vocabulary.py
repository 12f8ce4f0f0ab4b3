"""Category vocabularies: value counts, indexes and the fitted encoders.

Counting is one distributed aggregation over the stacked category columns
(partial counts per task, then a shuffle of one row per distinct value and
task).  Only the distinct values, which are what a fitted encoder holds,
are ranked and brought to the driver to build the Spark ML encoder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostguard.config import CATEGORY_COLUMNS
from frostguard.functions.cleaning import trim_spaces


def stacked_values(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, trim: bool = True) -> DataFrame:
    """(column_name, value) for every row and column, NULL values dropped."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                (trim_spaces(F.col(c).cast("string")) if trim else F.col(c).cast("string")).alias("value"),
            )
            for c in cols
        ]
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
    )


def category_counts(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, trim: bool = True) -> DataFrame:
    """(column_name, value, count) over all rows; NULLs are not counted."""
    return stacked_values(df, cols, trim).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def index_counts(counts: DataFrame) -> DataFrame:
    """Number each column's values from 0: most frequent first, ties by code point."""
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(
        "column_name",
        "value",
        "count",
        (F.row_number().over(w) - 1).cast("int").alias("index"),
    )


def fit_vocabulary(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, trim: bool = True) -> DataFrame:
    """The vocabulary table: column_name, value, count and index."""
    return index_counts(category_counts(df, cols, trim))


def _for_each_column(found: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per name in ``cols``, joined with what was found for it."""
    names = found.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return names.join(found, "column_name", "left")


def vocabulary_arrays(vocab: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column with its values in index order and the vocabulary size.

    Columns named in ``cols`` have a row even if they hold only NULLs.
    """
    found = vocab.groupBy("column_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("index", "value"))), lambda s: s["value"]
        ).alias("values")
    )
    values = F.coalesce("values", F.array().cast("array<string>"))
    every = found if cols is None else _for_each_column(found, cols)
    return every.select("column_name", values.alias("values"), F.size(values).alias("size"))


def collect_labels(vocab: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> list[list[str]]:
    """Bring the (small) vocabularies to the driver, in ``cols`` order."""
    rows = vocabulary_arrays(vocab, cols).collect()
    by_col = {r["column_name"]: list(r["values"]) for r in rows}
    return [by_col.get(c, []) for c in cols]


def encoder_from_vocabulary(
    vocab: DataFrame,
    cols: Sequence[str] = CATEGORY_COLUMNS,
    handle_invalid: str = "keep",
) -> PipelineModel:
    """Fitted encoders, one ``StringIndexerModel`` per column, built from a vocabulary table.

    Each column writes ``<col>_index``; unseen values and NULLs take index n,
    that column's vocabulary size, under ``keep``.  One model per column
    keeps every column's own size for that slot.
    """
    stages = [
        StringIndexerModel.from_labels(
            labels, inputCol=c, outputCol=f"{c}_index", handleInvalid=handle_invalid
        )
        for c, labels in zip(cols, collect_labels(vocab, cols))
    ]
    return PipelineModel(stages=stages)


def unseen_values(rows: DataFrame, vocab: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``cols`` in ``rows`` missing from the vocabulary, with row and id counts.

    The distinct values are compared with the vocabulary first, and only
    readings with one of the few unseen values are counted.
    """
    stacked = rows.select(
        "reading_id",
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), trim_spaces(c).alias("value")) for c in cols]
            )
        ),
    ).where(F.col("value").isNotNull())
    unseen = stacked.select("column_name", "value").distinct().join(vocab, ["column_name", "value"], "left_anti")
    return (
        stacked.join(unseen, ["column_name", "value"])
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("distinct_readings"))
    )


def approx_distinct_values(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each column's distinct trimmed values."""
    found = stacked_values(df, cols).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct")
    )
    return _for_each_column(found, cols).na.fill(0, ["approx_distinct"])
