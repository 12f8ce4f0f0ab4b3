import datetime as dt

from frostguard.operators import readings as R
from frostguard.operators import runs as RU
from frostguard.sources.schemas import FRIDGE_READINGS, TRAINING_RUNS

T0 = dt.datetime(2025, 6, 1)


def run(run_id, status, finished=None, trees=100, depth=2, acc=None, path=None, exp="fridge_failure"):
    return (run_id, exp, T0, finished, status, trees, depth, 42, None, None, acc, path)


def test_run_history_and_latest(spark):
    f1, f2 = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    rows = [
        run("a", "RUNNING"),
        run("a", " Finished ", f1, acc=0.8, path="m/a"),
        run("b", "FAILED", f1),
        run("b", "RUNNING"),
        run("c", "FINISHED", f2, acc=0.9, path="m/c"),
        run("c", "FINISHED", f2, acc=0.9, path="m/c"),
        run("d", "FINISHED", f2, acc=0.95, path="m/d"),
        run("e", "FINISHED", f2, acc=0.99, path="m/e", exp="scratch"),
        run("f", "odd"),
    ]
    df = spark.createDataFrame(rows, TRAINING_RUNS)
    hist = {r["run_id"]: r for r in RU.run_history(df).collect()}
    assert hist["a"]["status"] == "FINISHED" and hist["a"]["log_rows"] == 2 and hist["a"]["duration_seconds"] == 3600
    assert hist["b"]["status"] == "FAILED" and hist["c"]["log_rows"] == 2 and hist["f"]["status"] == "ODD"
    assert hist["f"]["duration_seconds"] is None
    latest = RU.newest_run(RU.finished_candidates(df)).collect()
    assert [r["run_id"] for r in latest] == ["d"]
    best = RU.best_run_per_setting(RU.finished_candidates(df, need_accuracy=True)).collect()
    assert len(best) == 1
    b = best[0]
    assert (b["runs"], b["best_run_id"], b["best_accuracy"]) == (3, "d", 0.95)
    assert abs(b["mean_accuracy"] - (0.8 + 0.9 + 0.95) / 3) < 1e-12
    assert RU.newest_run(RU.finished_candidates(df, experiment="none")).count() == 0


def reading(rid, ingested, temp=1.0, label="0", date="03/01/2025", time="00:00:00"):
    return (rid, 7, date, time, temp, "low", "normal", label, None, "f.csv", ingested)


def test_latest_versions_and_dedupe(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [reading(1, t1, 1.0), reading(1, t1, 1.0), reading(1, t2, 2.0), reading(2, t2, float("nan")), reading(2, t2, float("nan"))]
    df = spark.createDataFrame(rows, FRIDGE_READINGS)
    latest = {r["reading_id"]: r for r in R.latest_versions(df).collect()}
    assert latest[1]["fridge_temperature"] == 2.0 and latest[1]["versions"] == 2 and latest[2]["versions"] == 1
    assert R.dedupe_copies(df, ["reading_id", "ingested_at"]).count() == 3
    assert df.dropDuplicates().count() == 3


def test_quality_report_and_lateness(spark):
    t = dt.datetime(2025, 3, 1, 0, 0, 30)
    rows = [
        reading(1, t, 1.0, " 1", "03/01/2025", "00:00:00"),
        reading(2, t, 0.0, "NA", "02/30/2025", "24:00:00"),
        reading(3, t, float("nan"), None, None, None),
        reading(4, t + dt.timedelta(days=9), -1.0, "0 ", "3/1/2025", " 00:00:00"),
        reading(5, t - dt.timedelta(hours=1), 2.0, "1", "03/01/2025", "00:00:00"),
    ]
    df = spark.createDataFrame(rows, FRIDGE_READINGS)
    rep = {r["column_name"]: r for r in R.quality_report(df).collect()}
    assert (rep["date"]["nulls"], rep["date"]["unusable"]) == (1, 2)
    assert (rep["time"]["padded"], rep["time"]["unusable"]) == (1, 2)
    assert rep["fridge_temperature"]["unusable"] == 3 and rep["fridge_temperature"]["padded"] == 0
    assert (rep["label"]["padded"], rep["label"]["unusable"], rep["label"]["nulls"]) == (2, 1, 1)
    bands = {r["band"]: r for r in R.arrival_lateness(df).collect()}
    assert bands["under_1m"]["rows"] == 1 and bands["under_1m"]["max_lag_seconds"] == 30
    assert bands["unknown"]["rows"] == 3 and bands["unknown"]["max_lag_seconds"] is None
    assert bands["early"]["max_lag_seconds"] == -3570
    assert abs(sum(b["share"] for b in bands.values()) - 1.0) < 1e-12


def test_latest_versions_shuffle_once(spark):
    from frostguard.operators.readings import latest_versions

    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b")], "reading_id long, ingested_at long, x string")
    found = latest_versions(rows)
    assert found._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2
    assert [tuple(r) for r in found.collect()] == [(1, 2, "b", 2)]
