"""Landing CSV files, one row per physical line, parsed into typed readings.

A file's first line is its header; data lines map to columns by header
name, so files with different layouts land in one table.  All parsing is
built-in expressions: fields are cut with one regular expression, quoted
fields are unquoted with higher-order array functions, and each file's
header is joined to its lines by file and block of lines, so the lines of a
long file are parsed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target columns of the typed readings table and how each field is parsed.
TEXT_COLUMNS = ("date", "time", "temp_condition", "type", "label")
INTEGER_COLUMNS = ("reading_id", "ts")
NUMBER_COLUMNS = ("fridge_temperature",)

# One CSV field after its leading comma (a comma is put before the line):
# either wholly in double quotes (doubled quotes inside) or anything up to
# the next comma.  Every match consumes its comma, so no match is empty and
# an empty first field is not skipped.  The quoted part never gives back what
# it has read, so a field may be of any length.
FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'
# A well-formed quoted field: quotes around text whose inner quotes are doubled.
QUOTED_FIELD = r'\A"(?:[^"]|"")*+"\z'
# Lines of a file that are sure to be parsed by the same task.
BLOCK_LINES = 100
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

READINGS_COLUMNS = (
    "line_id",
    "file_name",
    "line_no",
    "reading_id",
    "ts",
    "date",
    "time",
    "fridge_temperature",
    "temp_condition",
    "type",
    "label",
)

TYPED_READINGS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("fridge_temperature", T.DoubleType()),
        T.StructField("temp_condition", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def strip_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing CR from every line and one leading BOM from line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, r"\A\x{FEFF}", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: quoted fields lose their quotes and keep inner commas."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(QUOTED_FIELD),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _field(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    value = F.when((pos > 0) & (pos <= F.size(fields)), F.try_element_at(fields, pos.cast("int")))
    return F.nullif(value, F.lit(""))


def _parsed(raw: Column, name: str) -> Column:
    if name in INTEGER_COLUMNS:
        return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("bigint"))
    if name in NUMBER_COLUMNS:
        return F.when(raw == "NaN", F.lit(float("nan"))).when(raw.rlike(NUMBER_TEXT), raw.try_cast("double"))
    return raw


def with_headers(lines: DataFrame) -> DataFrame:
    """Every line with its file's ``header``, which is NULL if the file has no line 1.

    A header is repeated once for each block of its file's lines.
    """
    block = lambda line_no: F.floor(line_no / BLOCK_LINES)
    headers = lines.groupBy("file_name").agg(
        F.first(F.when(F.col("line_no") == 1, F.col("text")), ignorenulls=True).alias("header"),
        F.max("line_no").alias("last"),
    )
    blocks = headers.select("file_name", "header", F.explode(F.sequence(F.lit(0), block(F.col("last")))).alias("block"))
    return lines.withColumn("block", block(F.col("line_no"))).join(blocks, ["file_name", "block"], "left").drop("block")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's header, its fields and what happens to it.

    Adds ``text`` (line without BOM/CR), ``header``, ``kind`` ('header',
    'skipped' or 'data'), ``fields``, ``header_fields``, raw per-column
    field text ``raw_<col>`` and parsed values ``<col>``.
    """
    text = strip_line(F.col("line"), F.col("line_no"))
    df = with_headers(lines.withColumn("text", text))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(
            (F.col("text") == F.col("header")) | (F.col("text") == "") | F.col("text").startswith("#"),
            F.lit("skipped"),
        )
        .otherwise(F.lit("data"))
    )
    df = df.withColumn("kind", kind).withColumns(
        {"fields": split_fields(F.col("text")), "header_fields": split_fields(F.col("header"))}
    )
    raws = {
        f"raw_{c}": _field(F.col("fields"), F.col("header_fields"), c)
        for c in INTEGER_COLUMNS + NUMBER_COLUMNS + TEXT_COLUMNS
    }
    df = df.withColumns(raws)
    return df.withColumns({c: _parsed(F.col(f"raw_{c}"), c) for c in INTEGER_COLUMNS + NUMBER_COLUMNS + TEXT_COLUMNS})


def _count_matches() -> Column:
    return F.coalesce(F.size("fields") == F.size("header_fields"), F.lit(False))


def _bad_parses() -> list[tuple[str, Column]]:
    return [
        (c, F.col(f"raw_{c}").isNotNull() & F.col(c).isNull())
        for c in INTEGER_COLUMNS + NUMBER_COLUMNS
    ]


def quarantine_reason() -> Column:
    """Why a data line is quarantined, or NULL when it is accepted."""
    bad = [F.when(cond, F.lit(c)) for c, cond in _bad_parses()]
    return F.when(~_count_matches(), F.lit("field_count")).otherwise(
        F.nullif(F.concat_ws("+", *bad), F.lit(""))
    )


def accepted_and_quarantined(lines: DataFrame) -> DataFrame:
    """Data lines with typed columns and ``reason`` (NULL for accepted lines)."""
    return classify_lines(lines).where(F.col("kind") == "data").withColumn("reason", quarantine_reason())


def typed_readings(classified_data: DataFrame) -> DataFrame:
    return classified_data.where(F.col("reason").isNull()).select(*READINGS_COLUMNS)


def quarantined_lines(classified_data: DataFrame) -> DataFrame:
    return classified_data.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def lenient_rows(lines: DataFrame) -> DataFrame:
    """Every data line as a row; fields that do not parse become NULL and are counted."""
    data = classify_lines(lines).where(F.col("kind") == "data")
    bad = sum((F.when(cond, F.lit(1)).otherwise(F.lit(0)) for _, cond in _bad_parses()), F.lit(0))
    bad = bad + F.when(_count_matches(), F.lit(0)).otherwise(F.lit(1))
    return data.select(*READINGS_COLUMNS, bad.cast("int").alias("bad_fields"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: header, line counts by outcome, BOM and CRLF flags."""
    df = classify_lines(lines).withColumn(
        "reason", F.when(F.col("kind") == "data", quarantine_reason())
    )
    return df.groupBy("file_name").agg(
        F.first("header", ignorenulls=True).alias("header"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNull()).alias("accepted"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("kind") == "skipped").alias("skipped"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("line").startswith("\ufeff"))), F.lit(False)
        ).alias("has_bom"),
        F.coalesce(F.max(F.col("line").endswith("\r")), F.lit(False)).alias("crlf"),
    )


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landing files into the one-row-per-line shape the parser takes.

    Each file is read whole (``wholetext``), so a file is never split across
    tasks or batches, and its lines are numbered from 1 in file order.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )
    exploded = files.select(
        "file_name", F.posexplode(F.split(F.regexp_replace(F.col("value"), r"\n\z", ""), "\n")).alias("pos", "line")
    )
    numbered = exploded.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
    return numbered.withColumn(
        "line_id", F.xxhash64("file_name", "line_no")
    ).withColumn("landed_at", F.current_timestamp().cast("timestamp_ntz"))
