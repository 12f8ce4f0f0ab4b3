"""The training run log: final state per run and the runs scoring should use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPERIMENT = "fridge_failure"


def normalized_status(c: str = "status") -> Column:
    return F.upper(F.btrim(F.col(c), F.lit(" ")))


def status_rank(status: Column) -> Column:
    """FINISHED over FAILED over RUNNING over anything else."""
    return (
        F.when(status == "FINISHED", F.lit(3))
        .when(status == "FAILED", F.lit(2))
        .when(status == "RUNNING", F.lit(1))
        .otherwise(F.lit(0))
    )


def run_history(runs: DataFrame) -> DataFrame:
    """One row per run with its best-status row and the number of log rows."""
    norm = runs.withColumn("status", normalized_status())
    fields = [c for c in norm.columns if c != "run_id"]
    order = F.struct(
        status_rank(F.col("status")),
        F.col("finished_at"),
        *[F.col(c) for c in fields],
    )
    picked = norm.groupBy("run_id").agg(
        F.max_by(F.struct(*fields), order).alias("r"), F.count(F.lit(1)).alias("log_rows")
    )
    return picked.select(
        "run_id",
        F.col("r.experiment").alias("experiment"),
        F.col("r.status").alias("status"),
        F.col("r.started_at").alias("started_at"),
        F.col("r.finished_at").alias("finished_at"),
        F.timestamp_diff("SECOND", F.col("r.started_at"), F.col("r.finished_at")).cast("bigint").alias(
            "duration_seconds"
        ),
        F.col("r.num_trees").alias("num_trees"),
        F.col("r.max_depth").alias("max_depth"),
        F.col("r.accuracy").alias("accuracy"),
        F.col("r.model_path").alias("model_path"),
        "log_rows",
    )


def finished_candidates(runs: DataFrame, experiment: str = EXPERIMENT, need_accuracy: bool = False) -> DataFrame:
    """Finished runs of ``experiment`` with a model, repeated log rows counted once."""
    cond = (
        (F.col("experiment") == experiment)
        & (normalized_status() == "FINISHED")
        & F.col("finished_at").isNotNull()
        & F.col("model_path").isNotNull()
    )
    if need_accuracy:
        cond = cond & F.col("accuracy").isNotNull()
    return runs.where(cond).dropDuplicates()


def newest_run(candidates: DataFrame) -> DataFrame:
    """The candidate with the latest finished_at, ties to the greater run_id; at most one row."""
    return candidates.orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).limit(1)


def best_run_per_setting(candidates: DataFrame) -> DataFrame:
    """Per (num_trees, max_depth): run count, mean accuracy and the best run."""
    per_run = candidates.groupBy("num_trees", "max_depth", "run_id").agg(
        F.max_by(F.struct("accuracy", "finished_at"), F.struct("accuracy", "finished_at")).alias("r")
    )
    return per_run.groupBy("num_trees", "max_depth").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("r.accuracy").alias("mean_accuracy"),
        F.max_by(
            F.struct(F.col("run_id"), F.col("r.accuracy").alias("accuracy")),
            F.struct(F.col("r.accuracy"), F.col("r.finished_at"), F.col("run_id")),
        ).alias("best"),
    ).select(
        "num_trees",
        "max_depth",
        F.col("runs").cast("bigint").alias("runs"),
        F.col("mean_accuracy").cast("double").alias("mean_accuracy"),
        F.col("best.run_id").alias("best_run_id"),
        F.col("best.accuracy").alias("best_accuracy"),
    )
