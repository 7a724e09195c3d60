"""Location reports built on the IP range table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.operators.aggregate import count_by_key
from logweave.plans import reports as R
from logweave.operators.lookup import DEFAULT_BROADCAST_ROWS, join_ip_range
from logweave.operators.ordered import with_prefix_max, with_previous_values
from logweave.sources.ip_ranges import BUCKET_BITS


def geo_share_by_location(
    lines: DataFrame, ranges: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Share of lines per location name, all ranges of a place rolled up."""
    return R.geo_share_by_location(ranges, max_broadcast_rows).run(lines)


def client_ip_locations(
    lines: DataFrame, ranges: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every distinct client IP text with its number, range and line count."""
    counts = count_by_key(lines.select(C.client_ip("line").alias("ip")).where(F.col("ip").isNotNull()), ["ip"])
    keyed = counts.withColumn("ip_num", C.fold_ipv4("ip"))
    located = join_ip_range(keyed, ranges, "ip_num", max_broadcast_rows)
    status = F.when(F.col("start_num").isNull(), F.lit("unmatched")).otherwise(F.lit("matched"))
    return located.select("ip", "ip_num", status.alias("status"), "start_num", "end_num", "location", "num")


def coalesce_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Merge chains of adjacent ranges with the same location into maximal runs.

    Two ranges chain when the second starts right after the first ends and the
    locations are equal. Ranges are disjoint, so in start order a run begins at
    every range that does not chain to its predecessor; each range belongs to
    the run of the latest such start at or before it (a running maximum).
    """
    keyed = ranges.withColumn("_bucket", F.shiftright("start_num", BUCKET_BITS))
    order = ["start_num", "end_num", "line_no"]
    prev = with_previous_values(keyed, "_bucket", order, ["end_num", "location"])
    chains = (F.col("start_num") == F.col("prev_end_num") + 1) & (F.col("location") == F.col("prev_location"))
    starts = prev.withColumn("_run_start", F.when(F.coalesce(chains, F.lit(False)), None).otherwise(F.col("start_num")))
    runs = with_prefix_max(starts, "_bucket", order, "_run_start", "run_start", inclusive=True)
    return runs.groupBy("run_start").agg(
        F.min("start_num").alias("start_num"),
        F.max("end_num").alias("end_num"),
        F.first("location").alias("location"),
        F.count(F.lit(1)).alias("ranges"),
    ).select("start_num", "end_num", "location", "ranges")
