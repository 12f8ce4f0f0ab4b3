import datetime as dt

from pyspark.sql import functions as F

from frostguard.sources import landing as L
from frostguard.sources.schemas import READING_LINES

LANDED = dt.datetime(2025, 6, 1, 12, 0, 0)


def lines_df(spark, files):
    rows, lid = [], 0
    for name, lines in files.items():
        for no, line in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, name, no, line, LANDED))
    return spark.createDataFrame(rows, READING_LINES)


# Made-up landing files for the test, with the dirty cases the parser must handle.
FILES = {
    "a.csv": [
        "\ufeffreading_id,date,time,fridge_temperature,temp_condition,type,label\r",
        "1,05/21/2025,15:46:35,5.22,low, normal,0\r",
        '2,05/21/2025,15:46:36,NaN,"lo,w","say ""hi""", 1 \r',
        "reading_id,date,time,fridge_temperature,temp_condition,type,label\r",
        "\r",
        "# junk line, with commas,,,,,,,,",
        "3,05/21/2025,15:46:37,err,low,normal,0",
        "4,05/21/2025,15:46:38,1.5,low,normal",
        "x4,05/21/2025,15:46:38,1.5,low,normal,0",
        "5,,,,,,",
        "6,05/21/2025,15:46:38,1.5,low,normal,0,extra,extra2",
    ],
    "b.csv": [
        "ts,date,time,fridge_temperature,temp_condition,label,type",
        "1717243200,06/01/2025,12:00:00,-40,high,1,defrost",
        " 1717243200,06/01/2025,12:00:00,3.,high,1,defrost",
    ],
}


def test_accepted_and_quarantined(spark):
    data = L.accepted_and_quarantined(lines_df(spark, FILES))
    acc = {(r["file_name"], r["line_no"]): r for r in L.typed_readings(data).collect()}
    quar = {(r["file_name"], r["line_no"]): r["reason"] for r in L.quarantined_lines(data).collect()}
    assert set(acc) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 10), ("b.csv", 2)}
    r = acc[("a.csv", 2)]
    assert (r["reading_id"], r["type"], r["label"], r["fridge_temperature"]) == (1, " normal", "0", 5.22)
    r = acc[("a.csv", 3)]
    assert r["temp_condition"] == "lo,w" and r["type"] == 'say "hi"' and r["label"] == " 1 "
    assert r["fridge_temperature"] != r["fridge_temperature"]
    r = acc[("a.csv", 10)]
    assert r["reading_id"] == 5 and r["date"] is None and r["fridge_temperature"] is None
    r = acc[("b.csv", 2)]
    assert r["ts"] == 1717243200 and r["reading_id"] is None and r["type"] == "defrost" and r["label"] == "1"
    assert quar == {
        ("a.csv", 7): "fridge_temperature",
        ("a.csv", 8): "field_count",
        ("a.csv", 9): "reading_id",
        ("a.csv", 11): "field_count",
        ("b.csv", 3): "ts",
    }


def test_lenient_rows_and_summary(spark):
    df = lines_df(spark, FILES)
    lenient = {(r["file_name"], r["line_no"]): r for r in L.lenient_rows(df).collect()}
    assert len(lenient) == 9
    assert lenient[("a.csv", 7)]["bad_fields"] == 1 and lenient[("a.csv", 7)]["fridge_temperature"] is None
    assert lenient[("a.csv", 8)]["bad_fields"] == 1 and lenient[("a.csv", 8)]["label"] is None
    assert lenient[("a.csv", 11)]["label"] == "0" and lenient[("a.csv", 11)]["bad_fields"] == 1
    assert lenient[("b.csv", 3)]["bad_fields"] == 1 and lenient[("b.csv", 3)]["fridge_temperature"] == 3.0
    summary = {r["file_name"]: r for r in L.file_summary(df).collect()}
    a = summary["a.csv"]
    assert a["header"] == "reading_id,date,time,fridge_temperature,temp_condition,type,label"
    assert (a["lines"], a["accepted"], a["quarantined"], a["skipped"]) == (11, 3, 4, 3)
    assert a["has_bom"] is True and a["crlf"] is True
    b = summary["b.csv"]
    assert (b["lines"], b["accepted"], b["quarantined"], b["skipped"], b["has_bom"], b["crlf"]) == (3, 1, 1, 0, False, False)
    for s in summary.values():
        assert s["lines"] == 1 + s["accepted"] + s["quarantined"] + s["skipped"]


def test_lines_of_a_long_file_are_spread_over_tasks(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "false")
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # A made-up file of one header and 7,999 readings.
    line = F.when(F.col("id") == 1, "reading_id,label").otherwise(F.concat("id", F.lit(",0")))
    lines = own.range(1, 8001).select(
        F.col("id").alias("line_id"), F.lit("long.csv").alias("file_name"), F.col("id").cast("int").alias("line_no"),
        line.alias("line"), F.lit(LANDED).alias("landed_at"),
    )
    parsed = L.typed_readings(L.accepted_and_quarantined(lines)).where("reading_id = line_no")
    tasks = [r["count"] for r in parsed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 7999 and max(tasks) < 4000


def test_lines_from_files(spark, scratch):
    with open(f"{scratch}/f1.csv", "w", newline="") as fh:
        fh.write("reading_id,date\r\n1,05/21/2025\r\n")
    got = L.lines_from_files(spark, scratch).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in got] == [(1, "reading_id,date\r"), (2, "1,05/21/2025\r")]


def test_long_and_odd_quoted_fields(spark):
    long = "x" * 300_000
    rows = [(f'"{long}",b',), ('"' + '""' * 5000 + '",b',), ('"' + "y" * 50_000,), ('"a\rb",c',)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(L.split_fields(F.col("line"))).collect()]
    assert got == [[long, "b"], ['"' * 5000, "b"], ['"' + "y" * 50_000], ["a\rb", "c"]]


def test_a_number_with_a_carriage_return_is_quarantined(spark):
    # Made-up lines with a stray carriage return inside a field.
    header = "reading_id,date,time,fridge_temperature,temp_condition,type,label"
    lines = [header, "5\r,05/21/2025,15:46:35,1.5,low,normal,0", "6,05/21/2025,15:46:35,1.5\r,low,normal,0", "7,05/21/2025,15:46:35,1.5,low,normal,0\r"]
    data = L.accepted_and_quarantined(lines_df(spark, {"c.csv": lines}))
    assert [r["reading_id"] for r in L.typed_readings(data).collect()] == [7]
    assert L.quarantined_lines(data).count() == 2
