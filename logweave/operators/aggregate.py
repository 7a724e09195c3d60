"""Aggregations shared by the reports.

Every report counts lines per key with ``count_by_key``: a hash aggregate
with a map-side partial step, so a hot key (one crawler address can make a
tenth of all lines) is combined inside each task before the shuffle.

Helpers take ``by``: extra grouping columns (such as ``window_start``) under
which the same report is computed independently, so one definition serves a
whole log and each window of a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by + keys, num``: lines per key; keys never seen get no row."""
    return df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("num"))


# Number of hash slices a group is split into before its top-k is taken.
TOP_K_SALTS = 32


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = (),
    rank_col: str | None = None,
    salt_cols: Sequence[str] = (),
    salts: int = TOP_K_SALTS,
) -> DataFrame:
    """The first ``k`` rows by ``order`` (ties must be broken inside ``order``).

    Without ``by`` this plans as ``TakeOrderedAndProject``: each task keeps its
    own k best rows and only those reach the final merge. With ``by`` it ranks
    inside each group in two phases when ``salt_cols`` (the row's key) are
    given: first inside ``salts`` hash slices of each group, keeping k rows per
    slice, then over those at most ``salts * k`` rows. A group holding a large
    share of all keys is thereby never ranked by a single task, and the result
    is exact because every row of the group's top k is in its slice's top k.
    """
    if not by:
        out = df.orderBy(*order).limit(k)
        if rank_col:
            out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return out
    if salt_cols and salts > 1:
        slice_of = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
        w_slice = Window.partitionBy(*by, slice_of).orderBy(*order)
        df = df.withColumn("_slice_rank", F.row_number().over(w_slice)).where(F.col("_slice_rank") <= k).drop(
            "_slice_rank"
        )
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def grand_total(df: DataFrame, num: str = "num") -> Column:
    """Sum of ``num`` over the whole DataFrame as a scalar-subquery column."""
    return df.select(F.coalesce(F.sum(num), F.lit(0)).alias("_total")).scalar()


def share_of_total(df: DataFrame, num: str = "num", by: Sequence[str] = (), out: str = "rate") -> DataFrame:
    """Add ``out = num / sum(num)`` over all rows (or within each ``by`` group).

    The whole-table total is a scalar subquery computed once; no row moves to
    a single partition.
    """
    if by:
        total = F.sum(num).over(Window.partitionBy(*by))
    else:
        total = grand_total(df, num)
    return df.withColumn(out, F.col(num).cast("double") / total)


def expand_counted_values(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    num: str = "num",
) -> DataFrame:
    """Per key, the list of ``value`` repeated ``num`` times, sorted, NULLs first.

    ``counts`` holds one row per (key, value) with its count, so the shuffle
    carries distinct pairs rather than every line; the list is expanded only
    at the end.
    """
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col(num).alias("n"))))
    return counts.groupBy(*keys).agg(pairs.alias("_pairs")).select(
        *keys,
        F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int")))).alias(out),
    )
