import pytest
from pyspark.sql import functions as F

from frostguard.operators import vocabulary as V


def test_frequency_order_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), (None,)], "c string")
    vocab = V.fit_vocabulary(df, ["c"])
    got = [(r["value"], r["count"], r["index"]) for r in vocab.orderBy("index").collect()]
    assert got == [("z", 2, 0), ("a", 1, 1), ("b", 1, 2)]
    arrays = V.vocabulary_arrays(vocab).collect()
    assert list(arrays[0]["values"]) == ["z", "a", "b"] and arrays[0]["size"] == 3


def test_trimmed_values_and_distinct_variants(spark):
    df = spark.createDataFrame([(" low",), ("low ",), ("LOW",), ("low\t",), ("",)], "c string")
    vocab = {r["value"]: r["count"] for r in V.fit_vocabulary(df, ["c"]).collect()}
    assert vocab == {"low": 2, "LOW": 1, "low\t": 1, "": 1}


def test_encoder_keep_and_error(spark):
    train = spark.createDataFrame([("b", "x"), ("a", "x"), ("z", "y"), ("z", None)], "c string, d string")
    vocab = V.fit_vocabulary(train, ["c", "d"])
    keep = V.encoder_from_vocabulary(vocab, ["c", "d"], "keep")
    new = spark.createDataFrame([("q", None), (None, "x"), ("z", "y")], "c string, d string")
    got = [tuple(r) for r in keep.transform(new).select("c_index", "d_index").collect()]
    assert got == [(3.0, 2.0), (3.0, 0.0), (0.0, 1.0)]
    strict = V.encoder_from_vocabulary(vocab, ["c", "d"], "error")
    with pytest.raises(Exception):
        strict.transform(new).collect()


def test_missing_column_is_skipped(spark):
    vocab = V.fit_vocabulary(spark.createDataFrame([("a", "0")], "c string, label string"), ["c", "label"])
    enc = V.encoder_from_vocabulary(vocab, ["c"], "keep")
    out = enc.transform(spark.createDataFrame([("a",)], "c string"))
    assert "label_index" not in out.columns and out.first()["c_index"] == 0.0


def test_unseen_values(spark):
    vocab = V.fit_vocabulary(spark.createDataFrame([("low", "normal")], "temp_condition string, type string"),
                             ["temp_condition", "type"])
    rows = spark.createDataFrame(
        [(1, " low", "Normal"), (1, "low", "Normal"), (2, None, "defrost"), (3, "low", "normal")],
        "reading_id long, temp_condition string, type string",
    )
    got = sorted(tuple(r) for r in V.unseen_values(rows, vocab, ["temp_condition", "type"]).collect())
    assert got == [("type", "Normal", 2, 1), ("type", "defrost", 1, 1)]


def test_approx_distinct_close_to_exact(spark):
    df = spark.range(20000).select((F.col("id") % 977).cast("string").alias("c"))
    got = V.approx_distinct_values(df, ["c"]).first()["approx_distinct"]
    assert abs(got - 977) <= round(0.05 * 977)


def test_columns_of_nulls_have_an_empty_vocabulary(spark):
    rows = spark.createDataFrame([("low", None)], "temp_condition string, type string")
    cols = ("temp_condition", "type")
    arrays = V.vocabulary_arrays(V.fit_vocabulary(rows, cols), cols).collect()
    assert {r["column_name"]: (list(r["values"]), r["size"]) for r in arrays} == {"temp_condition": (["low"], 1), "type": ([], 0)}
    sizes = {r["column_name"]: r["approx_distinct"] for r in V.approx_distinct_values(rows, cols).collect()}
    assert sizes == {"temp_condition": 1, "type": 0}
