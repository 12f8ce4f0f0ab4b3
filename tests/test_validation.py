import datetime as dt
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from frostguard.operators import forest as M
from frostguard.operators.features import assembler
from frostguard.plans import serving, validation
from frostguard.plans.cleaning import prepare_rows
from frostguard.plans.prepare import read_split, run_prepare
from frostguard.sources.tables import fridge_readings


def test_later_rows_leave_earlier_months_alone(spark, tiny):
    rows = prepare_rows(spark, tiny).select("reading_id", "ingested_at", "timestamp", "fridge_temperature_log", "label").persist()
    found = [tuple(r) for r in validation.later_months(spark, rows).collect()]
    assert len(found) >= 2 and sum(r[2] for r in found) < rows.count()
    last = found[-1][0]
    in_last = F.col("timestamp") >= F.lit(str(last)).cast("timestamp")
    changed = rows.withColumn("label", F.when(in_last, 1 - F.col("label")).otherwise(F.col("label"))).repartition(7)
    again = [tuple(r) for r in validation.later_months(spark, changed.unionByName(changed.where(in_last))).collect()]
    assert again[:-1] == found[:-1] and again[-1] != found[-1]
    assert validation.later_months(spark, rows.limit(0)).count() == 0


def test_one_class_in_the_past_is_predicted(spark):
    day = lambda month: dt.datetime(2025, month, 3)
    rows = [(i, day(1), day(1), float(i), 1) for i in range(9)] + [(10, day(2), day(2), 1.0, 1), (11, day(2), day(2), 2.0, 0)]
    readings = spark.createDataFrame(rows, "reading_id long, ingested_at timestamp, timestamp timestamp, fridge_temperature_log double, label int")
    assert [tuple(r) for r in validation.later_months(spark, readings).collect()] == [(dt.date(2025, 2, 1), 9, 2, 1, 0.5)]


def test_suspect_labels_get_what_is_left_by_the_other_label(spark, tiny):
    rows = prepare_rows(spark, tiny).dropDuplicates(["reading_id"]).select("reading_id", "fridge_temperature_log", "label").persist()
    found = validation.doubtful_labels(rows).join(rows.drop("label"), "reading_id")
    assert found.count() == rows.count()
    sums = found.groupBy("fold", "fridge_temperature_log").agg(
        F.min(F.when(F.col("label") == 1, F.col("label_probability"))).alias("one"),
        F.max(F.when(F.col("label") == 0, F.col("label_probability"))).alias("zero"),
    ).where("one IS NOT NULL AND zero IS NOT NULL")
    assert sums.count() and sums.where("abs(one + zero - 1) > 1e-9").count() == 0
    assert found.where("suspect != (label_probability < 0.1)").count() == 0
    assert validation.doubtful_labels(rows.limit(0)).count() == 0


def best_monotone(points):
    """Pool neighbouring (score, label) values until their means rise."""
    pools = []
    for score, labels in points:
        pools.append([[score], sum(labels), len(labels)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            scores, total, n = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + total, pools[-1][2] + n]
    return {score: total / n for scores, total, n in pools for score in scores}


def test_calibration_is_the_best_rising_curve(spark):
    draw = random.Random(5)
    rows = [(float(x), int(draw.random() < 0.2 + 0.5 * (x % 4 == 1) + x / 80)) for x in range(32) for _ in range(20)]
    vectors = assembler().transform(spark.createDataFrame(rows, "fridge_temperature_log double, label int"))
    forest = M.train_forest(vectors)
    score = vector_to_array("probability")[1].alias("score")
    by_score = {}
    for r in forest.transform(vectors).select(score, "label").collect():
        by_score.setdefault(r["score"], []).append(r["label"])
    want = best_monotone(sorted(by_score.items()))
    found = validation.calibrate(forest, vectors).transform(vectors).select(score, "failure_probability").distinct().collect()
    assert len(found) == len(want) and all(abs(r["failure_probability"] - want[r["score"]]) < 1e-9 for r in found)


def test_the_serving_model_changes_only_when_a_better_one_is_ready(spark, tiny, scratch, monkeypatch):
    paths = run_prepare(spark, fridge_readings(spark, tiny), f"{scratch}/prepared")
    train, log = read_split(spark, paths, "train"), f"{scratch}/service_log"
    assert serving.serving_model(spark, log) is None
    assert serving.retrain(spark, paths, scratch, train.limit(0)).count() == 0
    # A first model that learned from turned labels is easily beaten.
    turned = train.withColumn("label", (1 - F.col("label")).cast("int"))
    first = serving.retrain(spark, paths, scratch, turned).collect()
    assert [(r["model"], r["serving"]) for r in first] == [("candidate", True)]
    old = serving.serving_model(spark, log)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(serving, "put_into_service", stop)
        serving.retrain(spark, paths, scratch, train)
    assert serving.serving_model(spark, log) == old
    result = {r["model"]: r for r in serving.retrain(spark, paths, scratch, train).collect()}
    assert result["candidate"]["correct_rows"] > result["current"]["correct_rows"] and result["candidate"]["serving"]
    new = serving.serving_model(spark, log)
    assert new["model_path"] != old["model_path"]
    # An equal candidate doesn't take over.
    again = {r["model"]: r["serving"] for r in serving.retrain(spark, paths, scratch, train).collect()}
    assert again == {"candidate": False, "current": True} and serving.serving_model(spark, log) == new
