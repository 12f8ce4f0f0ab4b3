import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import types as T

from frostguard.sources.csv_files import read_csv, write_csv, write_keyed_predictions

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ntz", T.TimestampNTZType()),
        T.StructField("split", T.StringType()),
    ]
)

# Made-up values chosen to break naive CSV handling.
ODD = [
    (1, " padded ", 0.1 + 0.2, dt.datetime(2025, 3, 1, 1, 2, 3, 456789), dt.datetime(2025, 3, 1, 1, 2, 3, 7), "train"),
    (2, "", float("nan"), None, None, "test"),
    (3, None, None, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1), "train"),
    (4, 'multi\nline, "quoted"\r\nand \\ back', 1e-300, None, None, "test"),
    (5, "\t tab nbsp​", -0.0, None, None, "train"),
    (6, "#not a comment", 12345678.12345678, None, None, "test"),
]


def normal(rows):
    out = []
    for r in rows:
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def test_csv_roundtrip_is_exact_and_overwrites(spark, scratch):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = f"{scratch}/csv"
    write_csv(df.where("id > 3"), path, partition_by=["split"])
    write_csv(df, path, partition_by=["split"])
    back = read_csv(spark, path, SCHEMA).select(*SCHEMA.fieldNames())
    assert normal(back.collect()) == normal(df.collect())
    assert back.where("split = 'test'").count() == 3


def test_keyed_predictions(spark, scratch):
    df = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, 0.0)], "reading_id long, prediction double")
    path = f"{scratch}/pred"
    write_keyed_predictions(df, path)
    schema = T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("prediction", T.DoubleType())])
    assert sorted(map(tuple, read_csv(spark, path, schema).collect())) == [(1, 1.0), (1, 1.0), (2, 0.0)]
    write_keyed_predictions(df, path, key_cols=[])
    only = T.StructType([T.StructField("prediction", T.DoubleType())])
    assert sorted(r[0] for r in read_csv(spark, path, only).collect()) == [0.0, 1.0, 1.0]



TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="\x00", blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=10, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_csv_roundtrip_any_text(spark, values):
    import tempfile

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    df = spark.createDataFrame(list(enumerate(values)), schema)
    path = tempfile.mkdtemp(prefix="csv-prop-") + "/out"
    write_csv(df, path)
    assert sorted(map(tuple, read_csv(spark, path, schema).collect()), key=repr) == sorted(
        map(tuple, df.collect()), key=repr
    )


def test_a_long_file_of_numbers_is_read_by_several_tasks(spark, scratch):
    path = f"{scratch}/numbers"
    write_csv(spark.range(50_000).selectExpr("id", "id / 7.0 AS x").coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = read_csv(spark, path, T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType())]))
        assert back.rdd.getNumPartitions() > 3 and back.agg({"id": "sum"}).first()[0] == 50_000 * 49_999 // 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
