import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from frostguard.sources import landing as L
from frostguard.sources.schemas import FRIDGE_READINGS, INCOMING_READINGS, READING_LINES
from frostguard.streaming.dedupe import dedupe_stream
from frostguard.streaming.ingest import ingest_stream
from frostguard.streaming.upsert import upsert_stream

T0 = dt.datetime(2025, 6, 1)


def land(spark, folder, name, rows, schema):
    """Write rows as one Parquet file ``<folder>/<name>.parquet``, as a landing file arrives."""
    staging = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def incoming(rid, minutes, temp=1.0):
    return (rid, 9, "06/01/2025", "00:00:00", temp, "low", "normal", T0 + dt.timedelta(minutes=minutes))


def test_dedupe_passes_each_reading_once_across_batches_and_restarts(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    # Reading 1 is re-sent within the first file and again in later files.
    land(spark, src, "f1", [incoming(1, 5), incoming(1, 1), incoming(2, 2), incoming(2, 2)], INCOMING_READINGS)
    dedupe_stream(spark, src, out, max_files_per_trigger=1)
    land(spark, src, "f2", [incoming(1, 9), incoming(3, 10)], INCOMING_READINGS)
    land(spark, src, "f3", [incoming(3, 11), incoming(2, 12), incoming(4, 13)], INCOMING_READINGS)
    got = dedupe_stream(spark, src, out, max_files_per_trigger=1)
    firsts = {r["reading_id"]: r["received_at"] for r in got.collect()}
    assert got.count() == 4
    assert firsts == {1: T0 + dt.timedelta(minutes=1), 2: T0 + dt.timedelta(minutes=2),
                      3: T0 + dt.timedelta(minutes=10), 4: T0 + dt.timedelta(minutes=13)}


def fridge(rid, hours, temp):
    return (rid, 7, "03/01/2025", "00:00:00", temp, "low", "normal", "0", None, "f.csv", T0 + dt.timedelta(hours=hours))


def test_upsert_keeps_newest_version(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(spark, src, "f1", [fridge(1, 1, 1.0), fridge(2, 1, 2.0)], FRIDGE_READINGS)
    upsert_stream(spark, src, out, max_files_per_trigger=1)
    # A correction of reading 1, then a late older version of reading 2.
    land(spark, src, "f2", [fridge(1, 5, 1.5), fridge(3, 5, 3.0)], FRIDGE_READINGS)
    land(spark, src, "f3", [fridge(2, 0, 9.9), fridge(1, 5, 1.5)], FRIDGE_READINGS)
    table = upsert_stream(spark, src, out, max_files_per_trigger=1)
    got = {r["reading_id"]: r["fridge_temperature"] for r in table.collect()}
    assert got == {1: 1.5, 2: 2.0, 3: 3.0} and table.count() == 3


def test_ingest_each_file_once(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"

    def file_rows(name, start):
        lines = ["reading_id,date,time,fridge_temperature,temp_condition,type,label", "1,06/01/2025,00:00:00,1.0,low,normal,0", "bad"]
        return [(start + i, name, i + 1, line, T0) for i, line in enumerate(lines)]

    land(spark, src, "f1", file_rows("a.csv", 0), READING_LINES)
    ingest_stream(spark, src, out, max_files_per_trigger=1)
    land(spark, src, "f2", file_rows("b.csv", 10), READING_LINES)
    land(spark, src, "f3", file_rows("a.csv", 0), READING_LINES)
    readings, quarantine = ingest_stream(spark, src, out, max_files_per_trigger=1)
    assert sorted(r["file_name"] for r in readings.collect()) == ["a.csv", "b.csv"]
    assert sorted((r["file_name"], r["reason"]) for r in quarantine.collect()) == [("a.csv", "field_count"), ("b.csv", "field_count")]


def test_score_stream_survives_restart(spark, scratch, tiny):
    from pyspark.ml import PipelineModel

    from frostguard.plans.prepare import run_prepare
    from frostguard.plans.training import run_training
    from frostguard.sources.tables import fridge_readings
    from frostguard.streaming.scoring import score_stream

    paths = run_prepare(spark, fridge_readings(spark, tiny), f"{scratch}/prepared")
    trained, _ = run_training(spark, paths, f"{scratch}/model")
    stages = PipelineModel.load(paths.feature_stages)
    src, out = f"{scratch}/in", f"{scratch}/out"
    land(spark, src, "f1", [incoming(1, 1, 3.0), incoming(2, 2, 0.0), incoming(1, 1, 3.0)], INCOMING_READINGS)
    score_stream(spark, src, stages, trained.model, out, max_files_per_trigger=1)
    # The identical copy of reading 1 arrives again in a later file, with a new reading.
    land(spark, src, "f2", [incoming(1, 1, 3.0), incoming(3, 3, 9.0)], INCOMING_READINGS)
    got = score_stream(spark, src, stages, trained.model, out, max_files_per_trigger=1)
    rows = {(r["reading_id"], r["received_at"]): r["prediction"] for r in got.collect()}
    assert got.count() == 3 and set(rows) == {(1, T0 + dt.timedelta(minutes=1)), (2, T0 + dt.timedelta(minutes=2)), (3, T0 + dt.timedelta(minutes=3))}
    assert rows[(2, T0 + dt.timedelta(minutes=2))] is None
    assert rows[(1, T0 + dt.timedelta(minutes=1))] in (0.0, 1.0)


def test_score_stream_keeps_readings_that_arrive_days_late(spark, scratch, tiny):
    from pyspark.ml import PipelineModel

    from frostguard.plans.prepare import run_prepare
    from frostguard.plans.training import run_training
    from frostguard.sources.tables import fridge_readings
    from frostguard.streaming.scoring import score_stream

    paths = run_prepare(spark, fridge_readings(spark, tiny), f"{scratch}/prepared")
    trained, _ = run_training(spark, paths, f"{scratch}/model")
    stages = PipelineModel.load(paths.feature_stages)
    src, out, day = f"{scratch}/in", f"{scratch}/out", 24 * 60
    land(spark, src, "f1", [incoming(1, 5 * day, 3.0), incoming(2, 6 * day, 3.0)], INCOMING_READINGS)
    score_stream(spark, src, stages, trained.model, out)
    land(spark, src, "f2", [incoming(3, day, 3.0), incoming(1, 5 * day, 3.0)], INCOMING_READINGS)
    got = score_stream(spark, src, stages, trained.model, out)
    assert sorted(r["reading_id"] for r in got.collect()) == [1, 2, 3]


def test_ingest_takes_a_file_whose_lines_come_in_several_batches(spark, scratch):
    src, out = f"{scratch}/in", f"{scratch}/out"
    text = ["reading_id,date,time,fridge_temperature,temp_condition,type,label"] + [f"{i},06/01/2025,00:00:00,1.0,low,normal,0" for i in range(5)]
    rows = [(i, "a.csv", i + 1, line, T0) for i, line in enumerate(text)]
    late = [(10 + i, "b.csv", i + 1, line, T0) for i, line in enumerate(text)]
    # The end of b.csv comes before its header.
    for name, part in (("f1", rows[:3] + late[3:]), ("f2", rows[2:]), ("f3", late[:3])):
        land(spark, src, name, part, READING_LINES)
        readings, quarantine = ingest_stream(spark, src, out)
    assert sorted(r["line_id"] for r in readings.collect()) == [1, 2, 3, 4, 5, 11, 12, 13, 14, 15]
    assert quarantine.count() == 0


def test_upsert_table_is_right_after_every_batch_and_replay(spark, scratch):
    from frostguard.streaming.upsert import keyed_table, merge_batch

    batches = [[fridge(1, 1, 1.0), fridge(2, 2, 2.0)], [fridge(1, 0, 9.0), fridge(3, 1, 3.0)], [fridge(2, 5, 2.5)]]
    expected = [{1: 1.0, 2: 2.0}, {1: 1.0, 2: 2.0, 3: 3.0}, {1: 1.0, 2: 2.5, 3: 3.0}]
    for number, (rows, want) in enumerate(zip(batches, expected)):
        for _ in range(2):
            merge_batch(spark.createDataFrame(rows, FRIDGE_READINGS), number, scratch)
            assert {r["reading_id"]: r["fridge_temperature"] for r in keyed_table(spark, scratch).collect()} == want


def test_streams_read_tables_stored_as_folders(spark, scratch, tiny):
    from frostguard.streaming import jobs

    for name in ("incoming_readings", "reading_lines", "fridge_readings"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.stream_dedupe_incoming, jobs.stream_ingest_reading_files, jobs.stream_upsert_readings, jobs.stream_score_incoming):
        single, folder = job(spark, tiny), job(spark, scratch)
        key = "line_id" if "line_id" in single.columns else "reading_id"
        assert single.count() == folder.count() > 0
        assert single.select(key).exceptAll(folder.select(key)).count() == 0


def test_a_small_upsert_batch_writes_little(spark, scratch):
    from frostguard.streaming.merged_table import COMPACT_BATCHES
    from frostguard.streaming.upsert import keyed_table, merge_batch

    def written():
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(scratch) for f in files)

    merge_batch(spark.createDataFrame([fridge(i, 1, i / 7) for i in range(20_000)], FRIDGE_READINGS), 0, scratch)
    whole = written()
    sizes = []
    for number in range(1, COMPACT_BATCHES + 3):
        before = written()
        merge_batch(spark.createDataFrame([fridge(number, 2, -1.0)], FRIDGE_READINGS), number, scratch)
        sizes.append(written() - before)
        table = keyed_table(spark, scratch)
        assert table.count() == 20_000 and table.where("fridge_temperature = -1.0").count() == number
    # One of the batches writes the whole table anew, the others only their own row.
    assert sorted(sizes)[-2] < whole / 10 and whole / 2 < max(sizes) < 2 * whole


def test_silences_are_corrected_by_late_readings(spark, scratch):
    from frostguard.streaming.silence import silence_stream

    def reading(device, day, hour, arrived=None):
        text = dt.datetime(2025, 6, day, hour)
        return (0, device, text.strftime("%m/%d/%Y"), text.strftime("%H:%M:%S"), 1.0, "low", "normal", arrived or text)

    src, out = f"{scratch}/in", f"{scratch}/out"
    at = lambda day, hour: dt.datetime(2025, 6, day, hour)
    # Device 3 has a clock that runs ahead, so its time doesn't count as the newest.
    first = [reading(1, 1, 0), reading(1, 2, 0), reading(1, 5, 1), reading(2, 1, 3), reading(3, 20, 0, at(5, 0))]
    broken = [(0, None, "06/01/2025", "00:00:00", 1.0, "low", "normal", T0), (0, 4, "06/31/2025", "00:00:00", 1.0, "low", "normal", T0)]
    land(spark, src, "f1", first + broken, INCOMING_READINGS)
    silent = lambda: sorted(map(tuple, silence_stream(spark, src, out, 1).collect()))
    assert silent() == [(1, at(2, 0), at(5, 1)), (2, at(1, 3), None)]
    land(spark, src, "f2", [reading(1, 3, 12, at(9, 0)), reading(1, 1, 0)], INCOMING_READINGS)
    land(spark, src, "f3", [reading(2, 6, 0), reading(2, 2, 3, at(9, 0))], INCOMING_READINGS)
    assert silent() == [(1, at(2, 0), at(3, 12)), (1, at(3, 12), at(5, 1)), (2, at(2, 3), at(6, 0))]
