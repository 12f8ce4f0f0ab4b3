"""The failure forest: training, scoring, accuracy and a single-cut baseline."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostguard.config import FOREST, ForestSettings
from frostguard.operators.prefix import bucket_bounds_expr, running_totals


#: Training rows in one task.  Each row is kept with a count for every tree: about 125 MB a task for 100 trees.
ROWS_A_TASK = 250_000


def with_class_metadata(df: DataFrame, label_col: str = "label", num_classes: int = 2) -> DataFrame:
    """Declare the label as a nominal double with ``num_classes`` values.

    The forest then always knows both classes, even if a training sample
    happens to hold only one of them.
    """
    meta = {"ml_attr": {"type": "nominal", "name": label_col, "num_vals": num_classes}}
    return df.withColumn(label_col, F.col(label_col).cast("double").alias(label_col, metadata=meta))


def forest_classifier(settings: ForestSettings = FOREST, features_col: str = "features", label_col: str = "label") -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        maxBins=settings.max_bins,
        impurity=settings.impurity,
    )


def repeatable(train: DataFrame, count: int, *key: str) -> DataFrame:
    """Training rows dealt to tasks and ordered by their own values alone.

    The forest draws its samples by task and row, so the same ``count`` rows
    give the same forest whatever else their table holds and however it is
    stored.  Rows equal in ``key`` must be equal in features and label.
    """
    return train.repartition(max(1, -(-count // ROWS_A_TASK)), *key).sortWithinPartitions(*key)


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """The rows as they lie, or dealt to more tasks where one would hold far too many."""
    tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"))
    size = tasks.agg(F.max("n").alias("largest"), F.sum("n").alias("total")).first()
    if (size["largest"] or 0) <= 2 * ROWS_A_TASK:
        return rows
    return rows.repartition(-(-size["total"] // ROWS_A_TASK))


def train_forest(
    train: DataFrame,
    settings: ForestSettings = FOREST,
    features_col: str = "features",
    label_col: str = "label",
) -> RandomForestClassificationModel:
    """Fit the forest on ``features`` against the class number in ``label``.

    Fitting passes over the rows several times; the two columns are kept
    meanwhile, so the rows are cleaned and encoded once.
    """
    data = with_class_metadata(train.select(features_col, label_col), label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest_classifier(settings, features_col, label_col).fit(dealt_evenly(data))
    finally:
        data.unpersist()


def tree_depth(model: RandomForestClassificationModel) -> int:
    """Depth of the deepest tree."""
    return max((t.depth for t in model.trees), default=0)


def class_probabilities(scored: DataFrame) -> DataFrame:
    """Expose the forest's probability vector as ``probability_0`` and ``probability_1``."""
    p = vector_to_array(F.col("probability"))
    return scored.withColumns({"probability_0": p[0], "probability_1": p[1]})


def correct(label: str = "label", prediction: str = "prediction") -> Column:
    return F.col(label).cast("double") == F.col(prediction)


def accuracy_row(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, correct_rows and their ratio."""
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(correct(label, prediction)).alias("correct_rows"),
    ).select(
        "test_rows",
        "correct_rows",
        (F.col("correct_rows") / F.col("test_rows")).cast("double").alias("accuracy"),
    )


def confusion_counts(scored: DataFrame, classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Counts for every (label, prediction) pair of ``classes``, zeros included.

    One pass of conditional counts, then the pairs are unpivoted, so no
    join or shuffle of the scored rows is needed.
    """
    pairs = [(a, b) for a in classes for b in classes]
    counts = scored.agg(
        *[
            F.count_if((F.col("label") == a) & (F.col("prediction") == float(b))).alias(f"c_{a}_{b}")
            for a, b in pairs
        ]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).cast("int").alias("label"),
                        F.lit(float(b)).alias("prediction"),
                        F.col(f"c_{a}_{b}").cast("bigint").alias("count"),
                    )
                    for a, b in pairs
                ]
            )
        )
    )


THRESHOLD_SCHEMA = T.StructType(
    [
        T.StructField("cut", T.DoubleType()),
        T.StructField("side", T.StringType()),
        T.StructField("train_accuracy", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
    ]
)


def best_single_cut(train: DataFrame, feature: str = "fridge_temperature_log", label: str = "label") -> dict | None:
    """Fit the best one-cut rule on ``train``; returns cut, side and train accuracy.

    Side 'above' predicts 1 when the feature is above the cut; 'below' when
    at or under it.  Candidate cuts are the distinct training values.  Per
    value counts are aggregated first, running totals give each cut's
    correct count, and a distributed top-1 picks the winner (ties: 'above',
    then the smaller cut).
    """
    per_value = train.groupBy(F.col(feature).alias("cut")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n1")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Totals and bucket boundaries in one pass over the per-value table.
        totals = per_value.agg(
            F.sum("n").alias("n"), F.sum("n1").alias("n1"), bucket_bounds_expr("cut").alias("bounds")
        ).first()
        if totals is None or not totals["n"]:
            return None
        n, n1 = int(totals["n"]), int(totals["n1"])
        cum = running_totals(per_value, "cut", ["n", "n1"], bounds=totals["bounds"])
        # Above-cut rule: rows at or below the cut predicted 0, the rest 1.
        above = F.lit(n1) - F.col("cum_n1") + (F.col("cum_n") - F.col("cum_n1"))
        below = F.lit(n) - above
        ranked = cum.select(
            "cut",
            F.when(above >= below, F.lit("above")).otherwise(F.lit("below")).alias("side"),
            F.greatest(above, below).alias("right"),
        )
        best = ranked.orderBy(F.col("right").desc(), F.col("side").asc(), F.col("cut").asc()).first()
    finally:
        per_value.unpersist()
    return {"cut": float(best["cut"]), "side": best["side"], "train_accuracy": best["right"] / n}


def cut_prediction(cut: float, side: str, feature: str = "fridge_temperature_log") -> Column:
    x = F.col(feature)
    hit = (x > F.lit(cut)) if side == "above" else (x <= F.lit(cut))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def rule_accuracy(rows: DataFrame, rule: dict, feature: str = "fridge_temperature_log", label: str = "label") -> DataFrame:
    """One row with the share of ``rows`` the rule predicts right (NULL for no rows)."""
    return rows.agg(
        F.avg((cut_prediction(rule["cut"], rule["side"], feature) == F.col(label)).cast("double")).alias(
            "accuracy"
        )
    )
