"""Joins against lookup tables: broadcast only behind a size check.

A lookup table (IP ranges, boards) is small in practice but grows with the
data it describes, so it is broadcast only after counting it against a row
limit. Above the limit the join stays a shuffled hash or sort-merge join that
Catalyst plans on the equality keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.sources.ip_ranges import BUCKET_BITS

# Row limit under which a lookup side is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    if max_rows <= 0:
        return df
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def range_pieces(ranges: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Copy each range into every address bucket it touches.

    For disjoint ranges the result has at most (ranges + buckets) rows, and an
    address lies in exactly one bucket, so an equi-join on the bucket followed
    by the bounds test finds at most one range per address.
    """
    return ranges.select(
        "start_num",
        "end_num",
        "location",
        F.explode(
            F.sequence(F.shiftright("start_num", bucket_bits), F.shiftright("end_num", bucket_bits))
        ).alias("_bucket"),
    )


def prepare_range_lookup(
    ranges: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Range pieces per address bucket, marked for broadcast when small enough.

    The size check runs once here, so a streaming job that joins every
    micro-batch against the same ranges does not count them again per batch.
    """
    return bounded_broadcast(range_pieces(ranges, bucket_bits), max_broadcast_rows)


def join_range_pieces(
    keys: DataFrame, pieces: DataFrame, ip_num: str = "ip_num", bucket_bits: int = BUCKET_BITS, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join rows to prepared range pieces (see ``prepare_range_lookup``).

    If ``pieces`` hold several range tables, ``by`` names the columns that tell which one a row is looked up in.
    """
    k = keys.withColumn("_bucket", F.shiftright(F.col(ip_num), bucket_bits)).alias("_k")
    r = pieces.alias("_r")
    cond = (F.col("_k._bucket") == F.col("_r._bucket")) & F.col(f"_k.{ip_num}").between(
        F.col("_r.start_num"), F.col("_r.end_num")
    )
    for c in by:
        cond = cond & (F.col(f"_k.{c}") == F.col(f"_r.{c}"))
    return k.join(r, cond, "left").select(
        "_k.*", F.col("_r.start_num"), F.col("_r.end_num"), F.col("_r.location")
    ).drop("_bucket")


def join_ip_range(
    keys: DataFrame,
    ranges: DataFrame,
    ip_num: str = "ip_num",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Left-join each row to the range with ``start_num <= ip_num <= end_num``.

    Adds ``start_num, end_num, location`` (NULL when no range holds the
    address or the address is NULL). ``ranges`` must be disjoint, as
    ``load_ip_ranges`` guarantees, so rows never multiply. The join is an
    equi-join on the address bucket plus a bounds filter, so Catalyst plans a
    hash join rather than a nested loop. Aggregate ``keys`` by address first.
    """
    pieces = prepare_range_lookup(ranges, max_broadcast_rows, bucket_bits)
    return join_range_pieces(keys, pieces, ip_num, bucket_bits)


def prepare_board_lookup(boards: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``id, name, rank`` of the boards, marked for broadcast when small enough."""
    return bounded_broadcast(boards.select("id", "name", "rank"), max_broadcast_rows)


def join_board_lookup(
    counts: DataFrame,
    boards: DataFrame,
    id_col: str = "id",
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    prepared: bool = False,
) -> DataFrame:
    """Equi-join rows to boards on exact id text; ``boards`` has one row per id.

    With ``prepared`` the boards come from ``prepare_board_lookup`` and are
    used as they are.
    """
    side = boards if prepared else prepare_board_lookup(boards, max_broadcast_rows)
    return counts.join(side.withColumnRenamed("id", id_col), id_col, how)
