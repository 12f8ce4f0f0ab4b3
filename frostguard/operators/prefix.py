"""Running totals over an ordered column without moving all rows to one task.

Rows are bucketed by approximate quantiles of the order column; each bucket
computes its local running sums in parallel, bucket totals (one row per
bucket) give each bucket's offset, and a broadcast of those few offsets
finishes the sums.  Only the bucket boundaries and offsets, whose size is
the bucket count, ever sit in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_bounds_expr(order_col: str, buckets: int = 64) -> Column:
    """Aggregate expression for the bucket boundaries: approximate quantiles of ``order_col``."""
    probs = [k / buckets for k in range(1, buckets)]
    return F.percentile_approx(order_col, probs, 10000)


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    buckets: int = 64,
    bounds: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows with ``order_col`` <= this row's value.

    ``order_col`` must be unique per row (aggregate first), so the running
    sum at a value includes every row at or below it.  ``bounds`` are bucket
    boundaries from ``bucket_bounds_expr`` when the caller already has them.
    """
    if bounds is None:
        row = df.agg(bucket_bounds_expr(order_col, buckets).alias("b")).first()
        bounds = row["b"] if row else None
    bounds = sorted(set(bounds or []))
    if bounds:
        bound_arr = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(bound_arr, lambda b: b < F.col(order_col)))
    else:
        bucket = F.lit(0)
    tagged = df.withColumn("_bucket", bucket.cast("int"))
    local_w = (
        Window.partitionBy("_bucket").orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.withColumns({f"_local_{c}": F.sum(c).over(local_w) for c in sum_cols})
    totals = tagged.groupBy("_bucket").agg(*[F.sum(c).alias(f"_total_{c}") for c in sum_cols])
    # One row per bucket: the running offset of all earlier buckets.
    order_w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_total_{c}").over(order_w), F.lit(0)).alias(f"_offset_{c}") for c in sum_cols],
    )
    joined = local.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{c}") + F.col(f"_offset_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )
