"""Ingest landed CSV files as they arrive, each line once.

Spark's state store knows the lines taken so far, so a file landing twice is
ingested once, and a batch looks up only its own lines.  A batch is parsed
with the batch parser.  A file's lines may also come in several batches: its
header line is kept for later ones, which read the kept headers only if they
hold lines without one, and lines that come before their header wait for it.
Accepted rows, quarantined lines, headers and waiting lines are written per
batch and rewritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostguard.sources import landing as L
from frostguard.sources.schemas import READING_LINES
from frostguard.streaming.sinks import read_batch, read_batches, read_earlier_batches, run_available, write_batch

LINE_KEY = ["file_name", "line_no"]


def ingest_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run the ingest stream over everything available; returns (readings, quarantine).

    Lines whose file has no header yet are in neither; ``<out_dir>/waiting`` has them.
    """
    readings, quarantine, headers, waiting = (f"{out_dir}/{name}" for name in ("readings", "quarantine", "headers", "waiting"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = batch.unionByName(read_batch(spark, waiting, READING_LINES, batch_id - 1)).persist()
        first = lines.where("line_no = 1")
        headless = lines.join(first.select("file_name"), "file_name", "left_anti").select("file_name").distinct()
        known = spark.createDataFrame([], READING_LINES)
        if not headless.isEmpty():
            known = read_earlier_batches(spark, headers, READING_LINES, batch_id).join(headless, "file_name", "left_semi")
        headed = first.unionByName(known).select("file_name")
        # An earlier header joins its file's lines for parsing and is left out again as a header.
        ready = lines.join(headed, "file_name", "left_semi").unionByName(known)
        classified = L.accepted_and_quarantined(ready).select(*L.READINGS_COLUMNS, "line", "reason").persist()
        write_batch(L.typed_readings(classified), readings, batch_id)
        write_batch(L.quarantined_lines(classified), quarantine, batch_id)
        write_batch(first, headers, batch_id)
        write_batch(lines.join(headed, "file_name", "left_anti"), waiting, batch_id)
        classified.unpersist()
        lines.unpersist()

    reader = spark.readStream.schema(READING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).dropDuplicates(LINE_KEY).writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return (
        read_batches(spark, readings, L.TYPED_READINGS),
        read_batches(spark, quarantine, L.QUARANTINE),
    )
