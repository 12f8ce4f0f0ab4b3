"""Properties of the queries whose result SQL cannot state: models, sketches and streams."""
import math

import pytest
from pyspark.sql import functions as F
from frostguard.plans import cleaning, delivery, encoding, landing
from frostguard.streaming import jobs as streams


def collect_set(df, cols):
    return sorted(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*cols).collect())


def test_bin_edges(spark, tiny):
    edges = encoding.temperature_bin_edges(spark, tiny).orderBy("q").collect()
    train = cleaning.prepare_rows(spark, tiny).where("split = 'train'").select("fridge_temperature_log")
    values = sorted(r[0] for r in train.collect())
    assert [e["q"] for e in edges] == list(range(1, 32))
    assert all(a["edge"] <= b["edge"] for a, b in zip(edges, edges[1:]))
    for e in edges:
        assert values[0] <= e["edge"] <= values[-1]
        share = sum(1 for v in values if v <= e["edge"]) / len(values)
        assert abs(share - e["q"] / 32) <= 0.02


def test_keyless_split_covers_prepared_rows(spark, tiny):
    out = cleaning.random_split_keyless(spark, tiny)
    rows = cleaning.prepare_rows(spark, tiny)
    assert collect_set(out, ["reading_id", "ingested_at"]) == collect_set(rows, ["reading_id", "ingested_at"])
    n = out.count()
    train = out.where("split = 'train'").count()
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_incoming_scoring_batch_and_stream_agree(spark, tiny):
    batch = delivery.score_incoming_readings(spark, tiny)
    keys = ["reading_id", "received_at"]
    assert batch.count() == batch.select(*keys).distinct().count()
    assert batch.where(F.col("prediction").isNull() != ~(
        F.col("fridge_temperature_log").isNotNull() & ~F.isnan("fridge_temperature_log")
    )).count() == 0
    stream = streams.stream_score_incoming(spark, tiny)
    cols = keys + ["fridge_temperature_log", "prediction"]
    assert collect_set(stream, cols) == collect_set(batch, cols)


def test_write_predictions_equal_batch_scores(spark, tiny):
    written = delivery.write_predictions(spark, tiny)
    scores = delivery.batch_score(spark, tiny)
    assert collect_set(written, ["reading_id", "prediction"]) == collect_set(scores, ["reading_id", "prediction"])


def test_streams_equal_batch_definitions(spark, tiny):
    upsert = streams.stream_upsert_readings(spark, tiny)
    latest = cleaning.latest_reading_versions(spark, tiny).drop("versions")
    assert collect_set(upsert, latest.columns) == collect_set(latest, latest.columns)
    ingest = streams.stream_ingest_reading_files(spark, tiny)
    batch = landing.ingest_reading_files(spark, tiny)
    assert collect_set(ingest, batch.columns) == collect_set(batch, batch.columns)
    firsts = streams.stream_dedupe_incoming(spark, tiny)
    incoming = spark.read.parquet(f"{tiny}/incoming_readings.parquet")
    earliest = incoming.groupBy("reading_id").agg(F.min("received_at").alias("received_at"))
    assert collect_set(firsts, ["reading_id", "received_at"]) == collect_set(earliest, ["reading_id", "received_at"])
