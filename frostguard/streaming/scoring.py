"""Score new readings continuously with the saved feature stages and forest.

The stream reads arriving readings with an explicit schema, drops exact
re-deliveries with Spark's state store (keyed by reading id and arrival
time, and kept for good: a reading or its copy may come at any time and none
may be lost), cleans and scores each row as the batch job does, and appends keyed predictions and the quarantine of
unscorable rows.  Progress and dedupe state live in the checkpoint, so a
restarted job resumes where it stopped without loss or repeats.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostguard.plans.scoring import INCOMING_OUTPUT, INCOMING_SCORES, score_raw
from frostguard.sources.schemas import INCOMING_READINGS
from frostguard.streaming.sinks import read_batches, run_available, write_batch


def score_stream(
    spark: SparkSession,
    source: str,
    stages: PipelineModel,
    model: RandomForestClassificationModel,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the scoring stream over everything available at ``source``; returns all predictions."""
    reader = spark.readStream.schema(INCOMING_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = reader.parquet(source).dropDuplicates(["reading_id", "received_at"])
    scored = score_raw(stages, model, arriving).select(*INCOMING_OUTPUT)
    predictions, quarantine = f"{out_dir}/predictions", f"{out_dir}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, predictions, batch_id)
        write_batch(
            batch.where(F.col("prediction").isNull()).withColumn("reason", F.lit("temperature")),
            quarantine,
            batch_id,
        )
        batch.unpersist()

    query = (
        scored.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_batches(spark, predictions, INCOMING_SCORES)
