"""Row-level cleaning of fridge readings as built-in column expressions.

Each helper returns a ``Column`` so that the whole cleaning step collapses
into one projection over the scan.  Nothing here filters rows: rows that
cannot be used are flagged by ``valid`` and dealt with by the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostguard.config import CATEGORY_COLUMNS

# Strict reading time: MM/dd/yyyy HH:mm:ss with two-digit fields in range,
# a four-digit year and nothing else.  Day-of-month validity is checked when
# the timestamp is built.
READING_TIME_PATTERN = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/([0-9]{4}) "
    r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.btrim(_col(c), F.lit(" "))


def concat_date_time(date: str | Column = "date", time: str | Column = "time") -> Column:
    """``date`` + one space + ``time``; a NULL part is skipped, two NULLs give ''."""
    return F.concat_ws(" ", _col(date), _col(time))


def _time_fields(text: Column) -> dict[str, Column]:
    return {
        "month": F.substring(text, 1, 2).cast("int"),
        "day": F.substring(text, 4, 2).cast("int"),
        "year": F.substring(text, 7, 4).cast("int"),
        "hour": F.substring(text, 12, 2).cast("int"),
        "minute": F.substring(text, 15, 2).cast("int"),
        "second": F.substring(text, 18, 2).cast("int"),
    }


def reading_time_valid(text: str | Column) -> Column:
    """True when the text has the strict reading-time layout (calendar checked later)."""
    return F.coalesce(_col(text).rlike(READING_TIME_PATTERN), F.lit(False))


def parse_reading_time(text: str | Column) -> Column:
    """Timestamp of strict ``MM/dd/yyyy HH:mm:ss`` text read as UTC; NULL otherwise.

    The wall-clock fields are assembled with ``try_make_timestamp`` in UTC, so
    the result does not depend on the session time zone, impossible dates
    such as 02/30 give NULL and the job never fails on bad text.
    """
    text = _col(text)
    f = _time_fields(text)
    built = F.try_make_timestamp(
        f["year"], f["month"], f["day"], f["hour"], f["minute"], f["second"], F.lit("UTC")
    )
    return F.when(reading_time_valid(text), built)


def parse_reading_time_utc_wallclock(text: str | Column) -> Column:
    """The same instant as ``parse_reading_time`` as a zone-less UTC wall-clock value."""
    text = _col(text)
    f = _time_fields(text)
    built = F.try_make_timestamp_ntz(
        f["year"], f["month"], f["day"], f["hour"], f["minute"], f["second"]
    )
    return F.when(reading_time_valid(text), built)


def reading_hour(text: str | Column, timestamp: str | Column) -> Column:
    """Hour of day in UTC of a parsed reading time (the HH of valid text)."""
    return F.when(_col(timestamp).isNotNull(), F.substring(_col(text), 12, 2).cast("int"))


def reading_minute(text: str | Column, timestamp: str | Column) -> Column:
    """Minute of the hour in UTC of a parsed reading time (the mm of valid text)."""
    return F.when(_col(timestamp).isNotNull(), F.substring(_col(text), 15, 2).cast("int"))


def log_temperature(c: str | Column = "fridge_temperature") -> Column:
    """Natural log above 0; NaN stays NaN; zero, negatives and NULL give NULL."""
    t = _col(c)
    return F.when(F.isnan(t), F.lit(float("nan"))).when(t > 0, F.ln(t))


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = _col(c)
    return F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))


def cast_label(label_text: str | Column) -> Column:
    """Class number from trimmed label text: exactly '0' or '1', else NULL."""
    t = _col(label_text)
    return F.when(t == "0", F.lit(0)).when(t == "1", F.lit(1)).cast("int")


def clean_readings(readings: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """All row-level cleaning in one projection; no row is dropped.

    Adds ``fridge_temperature_log``, ``timestamp``, ``hour``, ``minute``,
    ``label_text`` (when a label column exists) and ``valid``; trims the
    category columns and turns ``label`` into an int.  Other columns pass
    through unchanged.
    """
    cols = readings.columns
    text = concat_date_time("date", "time")
    ts = parse_reading_time(text)
    out = readings.withColumns(
        {c: trim_spaces(c) for c in CATEGORY_COLUMNS if c in cols and c != "label"}
    )
    added = {
        "fridge_temperature_log": log_temperature("fridge_temperature"),
        "timestamp": ts,
        "hour": reading_hour(text, ts),
        "minute": reading_minute(text, ts),
    }
    if "label" in cols:
        # Text labels are trimmed; numeric labels (already cleaned rows) keep their value.
        added["label_text"] = trim_spaces(F.col("label").cast("string"))
        out = out.withColumns(added)
        out = out.withColumn("label", cast_label("label_text"))
        valid = F.col("label").isNotNull() & is_finite("fridge_temperature_log")
    else:
        out = out.withColumns(added)
        valid = is_finite("fridge_temperature_log")
    out = out.withColumn("valid", valid)
    if keep is not None:
        out = out.select(*keep)
    return out


def invalid_reason(label: str | Column = "label", log_col: str | Column = "fridge_temperature_log") -> Column:
    """Why a cleaned row cannot be trained on, or NULL when it can."""
    bad_label = _col(label).isNull()
    bad_temp = ~is_finite(log_col)
    return (
        F.when(bad_label & bad_temp, F.lit("label+temperature"))
        .when(bad_label, F.lit("label"))
        .when(bad_temp, F.lit("temperature"))
    )
