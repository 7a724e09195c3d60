"""Splitting a table into shards of near equal size, keeping groups of rows together.

Groups (equal texts, say) are put in an order by hash and dealt into 65,536 atomic buckets,
whose sizes are all that leaves the cluster. A binary search finds the smallest capacity with
which contiguous runs of buckets fit into the shards, checking each greedily; the shards are
then cut as evenly as that capacity allows. Only DataFrame functions touch the rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize

BUCKETS = 1 << 16
#: Rows are numbered in about so many cells; one very large group is spread over many of them.
_CELLS = 1 << 14


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which contiguous runs of `sizes` fill at most `shards` shards."""
    ends = list(accumulate(sizes))
    total = ends[-1] if ends else 0
    low, high = max([0, *sizes, -(-total // shards)]), total
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if _runs(ends, mid) <= shards else (mid + 1, high)
    return low


def _runs(ends: list[int], capacity: int) -> int:
    """How many shards of this capacity a greedy run needs."""
    count, filled = 0, 0
    while ends and filled < ends[-1]:
        filled = ends[bisect_right(ends, filled + capacity) - 1]
        count += 1
    return count


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Where each shard but the first starts; no shard is over `smallest_capacity`.

    Within that limit each cut comes as near as possible to an equal share of what is left.
    """
    capacity = smallest_capacity(sizes, shards)
    sums = [0, *accumulate(sizes)]
    total, n = sums[-1], len(sizes)
    latest_fit = [n]  # for k shards from the back: the first bucket from where they hold the rest
    for _ in range(shards - 1):
        latest_fit.append(bisect_left(sums, sums[latest_fit[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        share = sums[at] + (total - sums[at]) / left
        cut = bisect_left(sums, share)
        if cut > at and abs(sums[cut - 1] - share) <= abs(sums[min(cut, n)] - share):
            cut -= 1
        most = bisect_right(sums, sums[at] + capacity) - 1
        at = max(at, min(max(cut, latest_fit[left - 1]), most, n))
        cuts.append(at)
    return cuts


def assign_shards(rows: DataFrame, shards: int, *, size: Column, group: Column) -> DataFrame:
    """`rows` with `shard` (from 0) and `slot` (from 0 in each shard, without gaps).

    Rows with equal `group` values share a shard, nulls being a group too. `size` must not be
    negative; null counts as 0. Every row comes back once, also repeated ones. Columns of the
    input named `shard` or `slot` are replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    quoted = [F.col(f"`{c}`") for c in kept]
    marked = materialize(
        rows.select(
            F.struct(*quoted).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            F.pmod(F.xxhash64(group), F.lit(BUCKETS)).cast("int").alias("bucket"), F.xxhash64(*quoted).alias("mark"),
        ),
        "shard_rows",
    )
    buckets = materialize(marked.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n")).coalesce(1), "shard_buckets")
    sizes, n = [0] * BUCKETS, 0
    for r in buckets.collect():
        sizes[r["bucket"]] = r["size"]
        n += r["n"]
    cuts = F.array(*[F.lit(x) for x in cut_evenly(sizes, shards)]).cast("array<int>")
    cells = buckets.select(
        "bucket", (F.floor(F.col("n") * _CELLS / max(n, 1)) + 1).alias("parts"),
        F.size(F.filter(cuts, lambda c: c <= F.col("bucket"))).alias("shard"),
    )
    dealt = marked.join(F.broadcast(cells), "bucket").withColumn("part", F.pmod("mark", "parts"))
    # at most BUCKETS + _CELLS rows, numbered within each shard
    before = Window.partitionBy("shard").orderBy("bucket", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "bucket", "part").agg(F.count("*").alias("n"))
        .select("bucket", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    own = Window.partitionBy("bucket", "part").orderBy("mark")
    return (
        dealt.withColumn("nth", F.row_number().over(own))
        .join(F.broadcast(starts), ["bucket", "part"])
        .select("row.*", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))
    )
