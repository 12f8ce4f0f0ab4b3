"""Reports and de-duplication over raw and prepared readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostguard.functions.cleaning import (
    READING_TIME_PATTERN,
    concat_date_time,
    parse_reading_time_utc_wallclock,
    trim_spaces,
)


def dedupe_copies(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """One row per distinct row, where ``identity`` columns determine all others.

    When the table guarantees that rows equal in ``identity`` are equal in
    every column, de-duplicating on those keys equals a full-row distinct,
    but hashes and shuffles on two small columns instead of the whole row.
    The aggregation is partial per task first, so copies collapse before
    the shuffle.
    """
    return df.dropDuplicates(list(identity))


def latest_versions(df: DataFrame, key: str = "reading_id", version: str = "ingested_at") -> DataFrame:
    """The newest row per key plus ``versions``, the number of distinct version stamps.

    One aggregation and one shuffle: copies and older versions collapse in the
    task that reads them, so even a key holding a large share of all rows
    ships one row and its few version stamps per task.  Rows equal in
    (key, version) must be copies.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col(version)).alias("row"),
        F.size(F.collect_set(version)).alias("versions"),
    ).select(key, *[F.col(f"row.{c}").alias(c) for c in others], "versions")


def first_arrivals(df: DataFrame, key: str = "reading_id", arrived: str = "received_at") -> DataFrame:
    """The row of each key that arrived first; re-sends collapse in the task that reads them."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min_by(F.struct(*others), arrived).alias("row")).select(key, "row.*")


def _padded(c: str) -> Column:
    x = F.col(c)
    return F.coalesce(x.startswith(" ") | x.endswith(" "), F.lit(False))


DATE_PATTERN = r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/([0-9]{4})\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def _bad_date(c: str) -> Column:
    x = F.col(c)
    real = F.try_make_timestamp_ntz(
        F.substring(x, 7, 4).cast("int"),
        F.substring(x, 1, 2).cast("int"),
        F.substring(x, 4, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return x.isNotNull() & ~(x.rlike(DATE_PATTERN) & real.isNotNull())


def quality_report(readings: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, values padded with outer spaces and unusable values.

    A single global aggregation with conditional counts (partial per task),
    unpivoted to one row per column.
    """
    checks = {
        "date": {"padded": _padded("date"), "unusable": _bad_date("date")},
        "time": {
            "padded": _padded("time"),
            "unusable": F.col("time").isNotNull() & ~F.col("time").rlike(TIME_PATTERN),
        },
        "fridge_temperature": {
            "padded": F.lit(False),
            "unusable": F.col("fridge_temperature").isNotNull()
            & (F.isnan("fridge_temperature") | (F.col("fridge_temperature") <= 0)),
        },
        "temp_condition": {
            "padded": _padded("temp_condition"),
            "unusable": F.col("temp_condition").isNotNull() & (trim_spaces("temp_condition") == ""),
        },
        "type": {
            "padded": _padded("type"),
            "unusable": F.col("type").isNotNull() & (trim_spaces("type") == ""),
        },
        "label": {
            "padded": _padded("label"),
            "unusable": F.col("label").isNotNull() & ~trim_spaces("label").isin("0", "1"),
        },
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c, chk in checks.items():
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(chk["padded"]).alias(f"{c}__padded"),
            F.count_if(chk["unusable"]).alias(f"{c}__unusable"),
        ]
    wide = readings.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows").cast("bigint").alias("rows"),
                        F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                        F.col(f"{c}__padded").cast("bigint").alias("padded"),
                        F.col(f"{c}__unusable").cast("bigint").alias("unusable"),
                    )
                    for c in checks
                ]
            )
        )
    )


# Arrival lag bands: name and upper bound in seconds (exclusive), in order.
LATENESS_BANDS: tuple[tuple[str, int | None], ...] = (
    ("under_1m", 60),
    ("under_1h", 3600),
    ("under_1d", 86400),
    ("under_7d", 604800),
    ("over_7d", None),
)


def arrival_lateness(readings: DataFrame, arrived: str = "ingested_at") -> DataFrame:
    """Rows, share and largest lag per lateness band of arrival after the reading time."""
    taken = parse_reading_time_utc_wallclock(concat_date_time("date", "time"))
    lag = F.timestamp_diff("SECOND", taken, F.col(arrived))
    band = F.when(lag.isNull(), F.lit("unknown")).when(lag < 0, F.lit("early"))
    for name, upper in LATENESS_BANDS:
        band = band.when(lag < upper, F.lit(name)) if upper is not None else band.otherwise(F.lit(name))
    banded = readings.select(band.alias("band"), lag.alias("lag"))
    per_band = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag").cast("bigint").alias("max_lag_seconds")
    )
    total = Window.partitionBy()  # over the handful of band rows only
    return per_band.select(
        "band",
        "rows",
        (F.col("rows") / F.sum("rows").over(total)).cast("double").alias("share"),
        "max_lag_seconds",
    )


def label_rate_by(df: DataFrame, key: str) -> DataFrame:
    """Rows, failures (label 1) and their share per value of ``key``, NULL included."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("failures")
    ).withColumn("failure_share", (F.col("failures") / F.col("rows")).cast("double"))


def split_class_balance(prepared: DataFrame) -> DataFrame:
    """Rows, share within the split and distinct readings per (split, label)."""
    per = prepared.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("distinct_readings")
    )
    w = Window.partitionBy("split")  # over the few (split, label) rows
    return per.select(
        "split",
        "label",
        "rows",
        (F.col("rows") / F.sum("rows").over(w)).cast("double").alias("share"),
        "distinct_readings",
    )
