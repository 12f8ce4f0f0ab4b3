import random

from pyspark.sql import functions as F

from frostguard.config import ForestSettings
from frostguard.operators import forest as M
from frostguard.operators.features import assembler, assemble_array, quantile_edges, scale_without_centring, sample_stddev
from frostguard.operators.prefix import running_totals


def brute_best_cut(rows):
    n = len(rows)
    best = None
    for c in sorted({x for x, _ in rows}):
        above = sum(1 for x, y in rows if (1 if x > c else 0) == y)
        for side, right in (("above", above), ("below", n - above)):
            key = (-right, side, c)
            if best is None or key < best[0]:
                best = (key, c, side, right / n)
    return best[1], best[2], best[3]


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    vals = sorted(rnd.sample(range(-5000, 5000), 700))
    data = [(float(v), rnd.randint(0, 9)) for v in vals]
    df = spark.createDataFrame(data, "v double, w long")
    got = {r["v"]: r["cum_w"] for r in running_totals(df, "v", ["w"], buckets=16).collect()}
    acc = 0
    for v, w in data:
        acc += w
        assert got[v] == acc


def test_best_single_cut_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(400):
        x = round(rnd.uniform(0, 3), 2)
        y = 1 if (x > 1.7) != (rnd.random() < 0.15) else 0
        rows.append((x, y))
    rows += [(0.5, 1), (0.5, 0), (2.9, 1)]
    df = spark.createDataFrame(rows, "fridge_temperature_log double, label int")
    rule = M.best_single_cut(df)
    cut, side, acc = brute_best_cut(rows)
    assert (rule["cut"], rule["side"]) == (cut, side) and abs(rule["train_accuracy"] - acc) < 1e-12


def test_best_single_cut_prefers_below_when_inverse(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1), (3.0, 0), (4.0, 0)], "fridge_temperature_log double, label int")
    rule = M.best_single_cut(df)
    assert rule == {"cut": 2.0, "side": "below", "train_accuracy": 1.0}
    assert M.best_single_cut(df.where("false")) is None


def separable(spark, n=400):
    rnd = random.Random(1)
    rows = [(i, float(x), 1 if x > 1.5 else 0) for i, x in enumerate(rnd.uniform(0, 3) for _ in range(n))]
    return spark.createDataFrame(rows, "reading_id long, fridge_temperature_log double, label int")


def test_forest_learns_a_clean_cut(spark):
    df = assembler().transform(separable(spark))
    model = M.train_forest(df, ForestSettings(num_trees=20))
    scored = M.class_probabilities(model.transform(df))
    acc = M.accuracy_row(scored).first()
    assert acc["accuracy"] > 0.97
    bad = scored.where(
        (F.abs(F.col("probability_0") + F.col("probability_1") - 1) > 1e-9)
        | ((F.col("prediction") == 1.0) != (F.col("probability_1") > 0.5))
    ).count()
    assert bad == 0
    cm = M.confusion_counts(scored).collect()
    assert len(cm) == 4 and sum(r["count"] for r in cm) == acc["test_rows"]
    assert model.numClasses == 2 and M.tree_depth(model) <= 2


def test_forest_keeps_few_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(M, "ROWS_A_TASK", 50)
    trained_on = []

    class Classifier:
        def fit(self, rows):
            trained_on.extend(rows.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(M, "forest_classifier", lambda *_: Classifier())
    M.train_forest(assembler().transform(separable(spark).coalesce(1)))
    assert sum(r["count"] for r in trained_on) == 400
    assert max(r["count"] for r in trained_on) <= 100


def test_forest_knows_both_classes_from_one_class_sample(spark):
    df = assembler().transform(spark.createDataFrame([(1.0, 0), (2.0, 0)], "fridge_temperature_log double, label int"))
    model = M.train_forest(df, ForestSettings(num_trees=3))
    assert model.numClasses == 2


def test_assemble_and_scale(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, float("nan")), (4, float("inf")), (5, 3.0)],
                               "reading_id long, fridge_temperature_log double")
    arr = assemble_array(df).orderBy("reading_id").collect()
    assert [(r["reading_id"], list(r["features"])) for r in arr] == [(1, [1.0]), (5, [3.0])]
    sd = sample_stddev(df.where("reading_id in (1, 5)"), "fridge_temperature_log")
    assert abs(sd - 2 ** 0.5) < 1e-12
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert const.select(scale_without_centring("x", sample_stddev(const, "x"))).collect()[0][0] == 0.0


def test_quantile_edges_within_rank_error(spark):
    df = spark.range(10000).select((F.col("id") * 0.001).alias("x"))
    edges = quantile_edges(df, "x", 32).orderBy("q").collect()
    assert [r["q"] for r in edges] == list(range(1, 32))
    for r in edges:
        share = df.where(F.col("x") <= r["edge"]).count() / 10000
        assert abs(share - r["q"] / 32) <= 0.02


def test_label_is_never_a_feature_and_columns_are_checked(spark):
    import pytest

    from frostguard.operators.features import require_columns

    with pytest.raises(ValueError):
        assembler(["fridge_temperature_log", "label"])
    df = spark.createDataFrame([(1, "a")], "reading_id long, type string")
    with pytest.raises(ValueError):
        require_columns(df, ["reading_id", "temp_condition"], "test")
    require_columns(df, ["reading_id"], "test")
