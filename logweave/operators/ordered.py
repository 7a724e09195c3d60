"""Globally ordered scans without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one task.
These helpers split the order into buckets (a coarse prefix of the first
ordering column), run the window inside each bucket, and carry values across
bucket boundaries through a per-bucket summary. The summary has one row per
bucket, so its own ordered window is bounded by the number of buckets (for
example 65,536 for /16 buckets of IPv4 numbers), not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in order]


def with_prefix_max(
    df: DataFrame,
    bucket: str,
    order: Sequence[str],
    value: str,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: max of ``value`` over all rows before (or up to) each row.

    ``bucket`` must be non-decreasing along ``order``.
    """
    w = Window.partitionBy(bucket).orderBy(*_cols(order))
    upper = Window.currentRow if inclusive else -1
    local = df.withColumn("_local_max", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, upper)))
    per_bucket = df.groupBy(bucket).agg(F.max(value).alias("_bucket_max"))
    ws = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(bucket, F.max("_bucket_max").over(ws).alias("_before_max"))
    # One row per bucket: bounded by the bucket count, not by the data.
    return (
        local.join(F.broadcast(carried), bucket)
        .withColumn(out, F.greatest("_local_max", "_before_max"))
        .drop("_local_max", "_before_max")
    )


def with_previous_values(
    df: DataFrame,
    bucket: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each ``v``: its value on the previous row globally."""
    w = Window.partitionBy(bucket).orderBy(*_cols(order))
    order_struct = F.struct(*_cols(order))
    value_struct = F.struct(*[F.col(v) for v in values])
    local = df.withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull())
    for v in values:
        local = local.withColumn("_lag_" + v, F.lag(v).over(w))
    per_bucket = df.groupBy(bucket).agg(F.max_by(value_struct, order_struct).alias("_bucket_last"))
    ws = Window.orderBy(bucket)
    carried = per_bucket.select(bucket, F.lag("_bucket_last").over(ws).alias("_before_last"))
    # One row per bucket: bounded by the bucket count, not by the data.
    out = local.join(F.broadcast(carried), bucket)
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(F.col("_is_first"), F.col("_before_last")[v]).otherwise(F.col("_lag_" + v)),
        ).drop("_lag_" + v)
    return out.drop("_is_first", "_before_last")

