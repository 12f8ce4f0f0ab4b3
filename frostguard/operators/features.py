"""Feature vectors, scaling, quantile bin edges and the saved feature stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostguard.config import DEFAULT_FEATURES
from frostguard.functions.cleaning import clean_readings, is_finite


def usable_features(cols: Sequence[str] = DEFAULT_FEATURES) -> Column:
    """True when every listed feature is finite: the forest rejects NULL and NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def assemble_array(df: DataFrame, cols: Sequence[str] = DEFAULT_FEATURES, out: str = "features") -> DataFrame:
    """Rows with usable features, with ``out`` the feature values as array<double> in list order."""
    return df.where(usable_features(cols)).withColumn(
        out, F.array(*[F.col(c).cast("double") for c in cols])
    )


def require_columns(df: DataFrame, cols: Sequence[str], what: str) -> None:
    """Fail early when ``df`` lacks columns a job needs (encoders would skip them silently)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}; the input has {df.columns}")


def assembler(cols: Sequence[str] = DEFAULT_FEATURES, out: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """The Spark ML vector stage the forest reads.  The label is never a feature."""
    if "label" in cols or "label_index" in cols:
        raise ValueError("the label cannot be a feature")
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=handle_invalid)


def feature_stages(encoders: PipelineModel, cols: Sequence[str] = DEFAULT_FEATURES) -> PipelineModel:
    """Fitted chain: category encoders, then the feature vector.  Saved and loaded as one unit."""
    return PipelineModel(stages=[*encoders.stages, assembler(cols)])


def fit_scaled_feature_stages(
    encoders: PipelineModel, train: DataFrame, cols: Sequence[str] = DEFAULT_FEATURES
) -> PipelineModel:
    """Feature stages with the optional scaling stage, fitted on training rows.

    ``scaled_features`` is ``features`` divided by each element's sample
    standard deviation over ``train``, without centring; a constant
    element becomes 0.
    """
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withStd=True, withMean=False)
    return Pipeline(stages=[*encoders.stages, assembler(cols), scaler]).fit(train)


class CleanReadings(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage applying the row-level cleaning, so saved pipelines take raw rows.

    Cleaning is idempotent, so already cleaned rows pass through with the
    same values.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_readings(dataset)


def scoring_stages(features: PipelineModel, cols: Sequence[str] = DEFAULT_FEATURES) -> PipelineModel:
    """Cleaning, the encoders of the fitted feature stages and a vector that keeps non-finite values (as NaN).

    Raw readings go straight in; rows whose features are not finite still
    get a vector, and the scoring job sets their prediction to NULL.
    """
    return PipelineModel(stages=[CleanReadings(), *features.stages[:-1], assembler(cols, handle_invalid="keep")])


def sample_stddev(df: DataFrame, col: str) -> float | None:
    """Fit step of the scaler: the sample standard deviation (n-1) of ``col``; one aggregate row."""
    return df.agg(F.stddev_samp(col).alias("sd")).first()["sd"]


def scale_without_centring(col: str, sd: float | None) -> Column:
    """``col / sd`` with no mean subtracted; 0.0 when sd is 0, NaN or undefined."""
    if sd is None or sd != sd or sd == 0.0:
        return F.lit(0.0)
    return F.col(col) / F.lit(float(sd))


def quantile_edges(df: DataFrame, col: str, bins: int = 32, accuracy: int = 10000) -> DataFrame:
    """Rows (q, edge) for q = 1..bins-1: approximate q/bins quantiles of ``col``.

    One global aggregation with mergeable quantile sketches; relative rank
    error is at most 1/accuracy.
    """
    probs = [q / bins for q in range(1, bins)]
    return (
        df.where(is_finite(col))
        .agg(F.percentile_approx(col, probs, accuracy).alias("edges"))
        .where(F.col("edges").isNotNull())
        .select(F.posexplode("edges").alias("pos", "edge"))
        .select((F.col("pos") + 1).cast("int").alias("q"), F.col("edge").cast("double").alias("edge"))
    )
