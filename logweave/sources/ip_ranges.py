"""Load and validate the tab-separated IP-to-location range file.

A line is trimmed of characters with code 32 or below, split on tabs, and each
field trimmed the same way. Bounds fold to numbers with ``fold_ipv4``. Lines
that cannot give a range are kept with the first reason they fail, so the
range table and its quarantine always account for every input line:

``too_few_fields`` < ``bad_address`` < ``no_location`` < ``inverted`` <
``duplicate`` (same range and location as a lower line) < ``overlap``
(shares an address with another deduplicated range; both are dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions.patterns import RANGE_ADDRESS_PATTERN

RANGE_COLUMNS = ["line_no", "start_num", "end_num", "location"]

# Width in bits of the address buckets used by ordered scans and range joins.
BUCKET_BITS = 16


def scan_ip_range_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw range file as ``line_no, line``.

    ``line_no`` increases with the position in the file (it orders lines; it is
    not a dense count), which is all that deduplication needs.
    """
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def classify_range_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parsed range and first rejection reason (or NULL)."""
    # Only the first three fields are used, so only they are trimmed.
    parsed = lines.select("line_no", "line", F.split(C.trim_control("line"), "\t", -1).alias("_fields")).select(
        "line_no",
        "line",
        F.size("_fields").alias("_n"),
        C.trim_control(F.get("_fields", 0)).alias("_start"),
        C.trim_control(F.get("_fields", 1)).alias("_end"),
        C.trim_control(F.get("_fields", 2)).alias("location"),
    )
    start_ok = F.col("_start").rlike(RANGE_ADDRESS_PATTERN)
    end_ok = F.col("_end").rlike(RANGE_ADDRESS_PATTERN)
    with_nums = parsed.withColumn(
        "start_num", F.when(start_ok & end_ok, C.fold_ipv4("_start"))
    ).withColumn("end_num", F.when(start_ok & end_ok, C.fold_ipv4("_end")))
    reason = (
        F.when(F.col("_n") < 3, F.lit("too_few_fields"))
        .when(~(start_ok & end_ok), F.lit("bad_address"))
        .when(F.col("location") == "", F.lit("no_location"))
        .when(F.col("start_num") > F.col("end_num"), F.lit("inverted"))
    )
    classified = with_nums.withColumn("reason", reason).drop("_n", "_start", "_end")

    return with_range_verdicts(classified)


def with_range_verdicts(classified: DataFrame) -> DataFrame:
    """Mark duplicates and overlaps among the lines that passed the field checks.

    One shuffle by /16 address bucket of the start: exact repeats share their
    start, so they sit next to each other in the bucket's order (start, end,
    location, line_no) and the first copy survives. A forward running max of
    survivors' ends and a backward running min of survivors' starts give each
    survivor its neighbours inside the bucket; a per-bucket summary (at most
    one row per bucket) carries them across bucket boundaries.
    """
    valid = F.col("reason").isNull()
    keyed = classified.withColumn("_bucket", F.when(valid, F.shiftright("start_num", BUCKET_BITS)))
    order = [F.col(c) for c in ("start_num", "end_num", "location", "line_no")]
    w = Window.partitionBy("_bucket").orderBy(*order)
    w_back = Window.partitionBy("_bucket").orderBy(*[c.desc() for c in order])
    same_as_previous = (
        (F.lag("start_num").over(w) == F.col("start_num"))
        & (F.lag("end_num").over(w) == F.col("end_num"))
        & (F.lag("location").over(w) == F.col("location"))
    )
    marked = keyed.withColumn(
        "reason",
        F.when(valid & F.coalesce(same_as_previous, F.lit(False)), F.lit("duplicate")).otherwise(F.col("reason")),
    ).withColumn("_survivor", F.col("reason").isNull())
    survivor_end = F.when(F.col("_survivor"), F.col("end_num"))
    survivor_start = F.when(F.col("_survivor"), F.col("start_num"))
    scanned = marked.withColumn(
        "_prev_max_end", F.max(survivor_end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_next_start", F.min(survivor_start).over(w_back.rowsBetween(Window.unboundedPreceding, -1)))

    # Duplicates repeat their survivor's bounds, so the bucket extremes of the
    # survivors equal those of all lines that passed the field checks.
    per_bucket = keyed.where(F.col("_bucket").isNotNull()).groupBy("_bucket").agg(
        F.max("end_num").alias("_bucket_max_end"), F.min("start_num").alias("_bucket_min_start")
    )
    across = Window.orderBy("_bucket")
    carried = per_bucket.select(
        "_bucket",
        F.max("_bucket_max_end").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_max_end"),
        F.min("_bucket_min_start").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_after_min_start"),
    )
    # One row per /16 bucket of a start address: at most 2^16 (2^18 with spilled parts).
    joined = scanned.join(F.broadcast(carried), "_bucket", "left")
    prev_end = F.greatest("_prev_max_end", "_before_max_end")
    next_start = F.coalesce("_next_start", "_after_min_start")
    overlapping = F.col("_survivor") & ((prev_end >= F.col("start_num")) | (next_start <= F.col("end_num")))
    return joined.select(
        "line_no",
        "line",
        "start_num",
        "end_num",
        "location",
        F.when(F.coalesce(overlapping, F.lit(False)), F.lit("overlap")).otherwise(F.col("reason")).alias("reason"),
    )


def load_ip_ranges(lines: DataFrame) -> DataFrame:
    """Validated, disjoint ranges: ``line_no, start_num, end_num, location``."""
    return classify_range_lines(lines).where(F.col("reason").isNull()).select(*RANGE_COLUMNS)


def ip_range_rejects(lines: DataFrame) -> DataFrame:
    """Every dropped line: ``line_no, line, reason``."""
    return classify_range_lines(lines).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
