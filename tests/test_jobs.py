import pytest
from pyspark.sql import functions as F

from frostguard.config import ForestSettings
from frostguard.operators import forest as M
from frostguard.plans import cleaning, delivery
from frostguard.plans.prepare import read_prepared, read_quarantine, read_rows, run_prepare
from frostguard.plans.scoring import load_model, run_batch_score
from frostguard.plans.training import newest_recorded_run, read_runs, run_tracked_training, run_training
from frostguard.sources.tables import fridge_readings


@pytest.fixture(scope="module")
def flow(spark, tiny, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("flow"))
    readings = fridge_readings(spark, tiny)
    paths = run_prepare(spark, readings, f"{root}/prepared")
    trained, metrics = run_training(spark, paths, f"{root}/model")
    return root, paths, trained, metrics.first()


def test_prepare_covers_input_and_reruns_cleanly(spark, tiny, flow):
    root, paths, _, _ = flow
    raw = fridge_readings(spark, tiny).count()
    assert read_rows(spark, paths).count() == raw
    assert read_prepared(spark, paths).count() + read_quarantine(spark, paths).count() == raw
    again = run_prepare(spark, fridge_readings(spark, tiny), paths.root)
    assert read_rows(spark, again).count() == raw


def test_training_meets_baseline_bounds(spark, flow):
    _, paths, trained, metrics = flow
    prepared = read_prepared(spark, paths)
    rule = M.best_single_cut(prepared.where("split = 'train'"))
    rule_acc = M.rule_accuracy(prepared.where("split = 'test'"), rule).first()["accuracy"]
    share = prepared.where("split = 'test'").agg(F.avg("label")).first()[0]
    assert metrics["accuracy"] >= rule_acc - 0.03
    assert metrics["accuracy"] >= max(share, 1 - share) - 0.01
    assert (metrics["num_trees"], metrics["max_depth"]) == (100, 2)


def test_batch_score_reloads_and_replaces(spark, flow):
    root, paths, trained, metrics = flow
    out = f"{root}/pred"
    run_batch_score(spark, paths, trained.model_path, out)
    scores = run_batch_score(spark, paths, trained.model_path, out)
    assert scores.count() == metrics["test_rows"]
    assert scores.where((F.col("prediction") == 1.0) != (F.col("probability_1") > 0.5)).count() == 0
    per_value = scores.join(read_prepared(spark, paths).select("reading_id", "fridge_temperature_log").distinct(), "reading_id")
    assert per_value.groupBy("fridge_temperature_log").agg(F.countDistinct("prediction").alias("n")).where("n > 1").count() == 0
    loaded = load_model(trained.model_path)
    assert loaded.numTrees == trained.model.numTrees


def test_tracked_runs_and_latest(spark, flow):
    root, paths, _, _ = flow
    runs, models = f"{root}/runs", f"{root}/models"
    first, rec1 = run_tracked_training(spark, paths, runs, models, ForestSettings(num_trees=5))
    second, rec2 = run_tracked_training(spark, paths, runs, models, ForestSettings(num_trees=7))
    r1, r2 = rec1.first(), rec2.first()
    assert r1["run_id"] != r2["run_id"] and r1["model_path"] != r2["model_path"]
    assert read_runs(spark, runs).count() == 2
    assert newest_recorded_run(spark, runs)["run_id"] == r2["run_id"]
    assert load_model(r1["model_path"]).getNumTrees == 5


def test_end_to_end(spark, tiny):
    out = delivery.end_to_end_failure_scoring(spark, tiny)
    assert out.columns == ["reading_id", "label", "prediction"]
    held_out = cleaning.prepare_rows(spark, tiny).where("split = 'test'")
    assert out.count() == held_out.count() > 0
    usual = held_out.groupBy("label").count().agg(F.max("count")).first()[0] / held_out.count()
    assert out.where("label = prediction").count() / out.count() >= usual - 0.01


def test_prepare_from_raw_csv_and_score(spark, scratch):
    # Made-up raw export in the original column order, without a row key.
    lines = ["date,time,fridge_temperature,temp_condition,type,label"]
    for i in range(200):
        temp = 1.0 + (i % 40) * 0.25
        lines.append(f"03/{1 + i % 28:02d}/2025,{i % 24:02d}:00:00,{temp},{' low' if temp < 6 else 'high '},normal,{' 1' if temp > 6 else '0'}")
    lines += ["03/01/2025,03:04:05,0,low,normal,0", "3/1/2025,3:04:05,2.5,low,normal,NA"]
    with open(f"{scratch}/raw.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    paths = run_prepare_from(spark, f"{scratch}/raw.csv", f"{scratch}/prepared")
    assert read_rows(spark, paths).count() == 202
    assert read_quarantine(spark, paths).count() == 2
    trained, metrics = run_training(spark, paths, f"{scratch}/model")
    assert metrics.first()["accuracy"] > 0.9


def run_prepare_from(spark, csv_path, out):
    from frostguard.plans.prepare import prepare_from_csv

    return prepare_from_csv(spark, csv_path, out)


def test_scaling_stage_matches_training_sd(spark, tiny):
    from frostguard.operators.features import fit_scaled_feature_stages, sample_stddev
    from frostguard.plans.encoding import all_rows_encoder
    from frostguard.plans.cleaning import prepare_rows
    from pyspark.ml.functions import vector_to_array

    rows = prepare_rows(spark, tiny)
    train = rows.where("split = 'train'")
    stages = fit_scaled_feature_stages(all_rows_encoder(spark, tiny), train)
    sd = sample_stddev(train, "fridge_temperature_log")
    out = stages.transform(rows).select("fridge_temperature_log", vector_to_array("scaled_features")[0].alias("s"))
    assert out.where(F.abs(F.col("s") - F.col("fridge_temperature_log") / sd) > 1e-9).count() == 0


def test_saved_stages_score_raw_rows_like_prepared_ones(spark, tiny, flow):
    from pyspark.ml import PipelineModel

    from frostguard.functions.cleaning import clean_readings, is_finite
    from frostguard.plans.scoring import score, score_raw
    from frostguard.sources.tables import incoming_readings

    _, paths, trained, _ = flow
    raw = incoming_readings(spark, tiny).dropDuplicates(["reading_id", "received_at"])
    stages = PipelineModel.load(paths.feature_stages)
    columns = ["reading_id", "received_at", "prediction"]
    direct = score_raw(stages, trained.model, raw).select(*columns)
    usable = clean_readings(raw).where(is_finite("fridge_temperature_log"))
    cleaned = score(stages, trained.model, usable).select(*columns)
    scored = direct.where(F.col("prediction").isNotNull())
    assert sorted(map(tuple, scored.collect()), key=repr) == sorted(map(tuple, cleaned.collect()), key=repr)
    assert direct.count() == raw.count() > scored.count()


def test_feature_stages_roundtrip_equals_stages_before_saving(spark, tiny):
    from frostguard.plans import encoding

    before = encoding.feature_stages_apply(spark, tiny)
    after = encoding.feature_stages_roundtrip(spark, tiny).select(*before.columns)
    assert before.count() > 0
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_score_drift_counts_every_reading_once(spark, tiny):
    from frostguard.sources.tables import incoming_readings

    rows = delivery.daily_score_drift(spark, tiny).collect()
    assert sum(r["readings"] for r in rows) == incoming_readings(spark, tiny).select("reading_id").distinct().count()
    assert len({r["day"] for r in rows}) == len(rows) and len({r["training_share"] for r in rows}) == 1
    for r in rows:
        assert r["predicted_share"] == (r["predicted_failures"] / r["scored"] if r["scored"] else None)
