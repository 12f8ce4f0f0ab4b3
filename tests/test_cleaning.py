import datetime as dt
import math

from pyspark.sql import functions as F

from frostguard.functions import cleaning as C


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trim_removes_only_outer_spaces(spark):
    df = spark.createDataFrame([(" \ta ",), (" low ",), ("",), (None,), ("in ner",)], "x string")
    got = [r[0] for r in df.select(C.trim_spaces("x")).collect()]
    assert got == ["\ta", " low", "", None, "in ner"]
    twice = df.select(C.trim_spaces(C.trim_spaces("x"))).collect()
    assert [r[0] for r in twice] == got


def test_concat_skips_nulls(spark):
    df = spark.createDataFrame([(None, "a"), (None, None), ("", "t"), ("d", None)], "d string, t string")
    assert [r[0] for r in df.select(C.concat_date_time("d", "t")).collect()] == ["a", "", " t", "d"]


def test_parse_reading_time_strict(spark):
    texts = [
        "01/02/2024 03:04:05",
        "1/2/2024 3:04:05",
        "02/30/2025 00:00:00",
        "02/29/2024 12:00:00",
        "01/02/2024 24:00:00",
        "01/02/2024",
        "",
        None,
        " 01/02/2024 03:04:05",
        "01/02/2024  03:04:05",
        "2024-01-02 03:04:05",
        "01/02/2024 03:04:60",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ts = C.parse_reading_time("t")
    got = df.select(F.unix_seconds(ts)).collect()
    assert got[0][0] == 1704164645
    assert got[3][0] is not None
    assert all(r[0] is None for i, r in enumerate(got) if i not in (0, 3))


def test_time_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("03/09/2025", "02:30:00"), ("03/10/2024", "02:30:00")], "date string, time string")
        text = C.concat_date_time("date", "time")
        ts = C.parse_reading_time(text)
        got = df.select(C.reading_hour(text, ts), C.reading_minute(text, ts), F.unix_seconds(ts)).collect()
        assert [(r[0], r[1]) for r in got] == [(2, 30), (2, 30)]
        assert got[0][2] == int(dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_log_temperature(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (float("nan"),), (None,), (math.e,), (4.5,)], "t double")
    got = [r[0] for r in df.select(C.log_temperature("t")).collect()]
    assert got[0] is None and got[1] is None and math.isnan(got[2]) and got[3] is None
    assert abs(got[4] - 1.0) < 1e-12 and abs(math.exp(got[5]) - 4.5) < 1e-12


def test_cast_label(spark):
    df = spark.createDataFrame([(" 1 ",), ("0",), ("NA",), ("?",), ("",), (None,), ("\t1",), ("01",)], "l string")
    got = [r[0] for r in df.select(C.cast_label(C.trim_spaces("l"))).collect()]
    assert got == [1, 0, None, None, None, None, None, None]


def test_clean_readings_keeps_every_row_and_flags_validity(spark):
    schema = "reading_id long, date string, time string, fridge_temperature double, temp_condition string, type string, label string"
    df = spark.createDataFrame(
        [
            (1, "01/02/2024", "03:04:05", 4.0, " low", "normal ", " 1"),
            (2, "01/02/2024", "03:04:05", 0.0, "low", "normal", "0"),
            (3, None, None, float("nan"), None, None, None),
            (3, None, None, float("inf"), None, None, "1"),
        ],
        schema,
    )
    out = C.clean_readings(df).orderBy("reading_id", "fridge_temperature").collect()
    assert len(out) == 4
    assert out[0]["temp_condition"] == "low" and out[0]["type"] == "normal" and out[0]["label"] == 1
    assert out[0]["hour"] == 3 and out[0]["minute"] == 4 and out[0]["valid"] is True
    assert [r["valid"] for r in out[1:]] == [False, False, False]
    reasons = C.clean_readings(df).select(C.invalid_reason()).orderBy("reading_id").collect()
    assert sorted(str(r[0]) for r in reasons) == sorted(["None", "temperature", "label+temperature", "temperature"])


def test_real_rows_do_not_depend_on_session_zone(spark, tiny):
    from frostguard.plans import cleaning as Q

    def snapshot():
        parsed = Q.parse_reading_time(spark, tiny).select("reading_id", "ingested_at", "epoch_seconds")
        hours = Q.reading_hour(spark, tiny).select("reading_id", "ingested_at", "hour")
        lateness = Q.arrival_lateness(spark, tiny)
        return (
            sorted(map(tuple, parsed.collect()), key=repr),
            sorted(map(tuple, hours.collect()), key=repr),
            sorted(map(tuple, lateness.collect()), key=repr),
        )

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_with_a_line_break_are_unusable(spark):
    from frostguard.functions.cleaning import parse_reading_time

    rows = spark.createDataFrame([("03/01/2025 00:00:00\n",), ("03/01/2025 00:00:00\r",), ("03/01/2025 00:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_reading_time("t")).collect()] == [True, True, False]
