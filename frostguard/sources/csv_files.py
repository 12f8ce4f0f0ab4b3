"""CSV output that reads back exactly.

Spark's CSV defaults trim spaces, fold '' into NULL, cut timestamps to
milliseconds and break on multi-line values.  These options keep every
value: spaces stay, quotes are doubled, NULL is an unquoted empty field
and '' a quoted one, timestamps keep microseconds and multi-line text is
read back whole.  The one value that cannot round-trip is a string made of
a single U+0000 character, which marks NULL on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker that the reader maps to NULL; unquoted empty fields are NULL anyway.
NULL_MARK = "\u0000"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""', "lineSep": "\n"}
READ_OPTIONS = {**_COMMON, "nullValue": NULL_MARK, "emptyValue": "", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV with a header, replacing whatever ``path`` held."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with the given schema.

    Only text can hold line breaks; files without text columns are cut at
    any line and read by as many tasks as their size asks for.
    """
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    return spark.read.schema(schema).options(**READ_OPTIONS, multiLine=has_text).csv(path)


def write_keyed_predictions(
    scored: DataFrame,
    path: str,
    key_cols: Sequence[str] = ("reading_id",),
    value_cols: Sequence[str] = ("prediction",),
) -> None:
    """Write key columns and predictions as CSV with a header, replacing earlier output.

    An empty key list writes the prediction column alone.
    """
    write_csv(scored.select(*key_cols, *value_cols), path)


def read_readings_csv(
    spark: SparkSession, path: str, target: T.StructType, infer: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read raw readings CSV (a file or a folder of parts) with a header, by column name.

    Without ``infer`` every field is read as text and only the columns of
    ``target`` are kept, cast to their declared types (a value that does not
    fit becomes NULL); columns missing from the file are NULL.  Text is not
    trimmed, and date and time stay text, so nothing is guessed.  With
    ``infer`` Spark infers the types in an extra pass, as plain CSV readers do.
    Without ``multi_line`` no field may hold a line break, and a large file is
    read by several tasks.
    """
    reader = spark.read.options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=multi_line,
        escape='"',
        inferSchema=infer,
    )
    raw = reader.csv(path)
    present = set(raw.columns)
    cols = []
    for f in target.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
