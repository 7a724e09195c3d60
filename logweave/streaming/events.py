"""Stream jobs over the log topic beyond fixed arrival windows.

Each takes new messages only (see ``arrivals``) and writes what they add: counts, sketches of
distinct visitors, parts of sessions, or the lines themselves. Reading a job's table adds the
parts up. Whether a line is late follows from its own two times, so a line dated in the future
doesn't touch others.

The ``start_`` functions accept any stream of topic messages, live or captured, and a trigger; the
``read_`` functions give the result so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions import columns as C
from logweave.sources.messages import MESSAGE_KEY, decode_messages, decode_value
from logweave.streaming.arrivals import read_table_or_none, start_arrivals
from logweave.streaming.current import SLICE, CurrentTable, time_slice

# A line is on time if it arrives at most this long after its written time.
LATE_LIMIT = "2 hours"
EVENT_WINDOW = "10 minutes"
# A session ends after more than this many idle seconds.
SESSION_IDLE = 1800
# Size of the distinct-visitor sketches: a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def timed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("event_time", C.line_event_time("line"))


def on_time(lines: DataFrame) -> DataFrame:
    """Lines with a readable time that arrived at most two hours after it."""
    t = timed(lines)
    return t.where(F.col("event_time").isNotNull() & (F.col("msg_ts") <= F.col("event_time") + F.expr(f"INTERVAL {LATE_LIMIT}")))


def start_parts(
    messages: DataFrame, work: str, parts_of: Callable[[DataFrame], DataFrame], trigger: dict | None = None
) -> StreamingQuery:
    """Write ``parts_of(new lines)`` of every batch to ``work/out/batch_id=N``."""

    def process(new: DataFrame, batch_id: int) -> None:
        parts_of(decode_messages(new)).write.mode("overwrite").parquet(f"{work}/out/batch_id={batch_id}")

    return start_arrivals(messages, MESSAGE_KEY, work, process, trigger)


def read_parts(spark: SparkSession, work: str, schema: str) -> DataFrame:
    """All parts written so far; an empty table if there are none."""
    parts = read_table_or_none(spark, f"{work}/out")
    return spark.createDataFrame([], schema) if parts is None else parts.drop("batch_id")


# --- event-time page views -----------------------------------------------------


def event_time_page_views(lines: DataFrame) -> DataFrame:
    """``window_start, ip, num`` over 10-minute windows of written time, for on-time lines."""
    return on_time(lines).groupBy(F.window("event_time", EVENT_WINDOW).alias("w"), C.client_ip("line").alias("ip")).agg(
        F.count(F.lit(1)).alias("num")
    ).select(F.col("w.start").alias("window_start"), "ip", "num")


def read_event_time_page_views(spark: SparkSession, work: str) -> DataFrame:
    parts = read_parts(spark, work, "window_start timestamp, ip string, num bigint")
    return parts.groupBy("window_start", "ip").agg(F.sum("num").alias("num"))


# --- arrival-hour aggregates ---------------------------------------------------


def late_lines(lines: DataFrame) -> DataFrame:
    """``hour, on_time, late, untimed`` per hour of arrival."""
    t = timed(lines)
    untimed = F.col("event_time").isNull()
    late = ~untimed & (F.col("msg_ts") > F.col("event_time") + F.expr(f"INTERVAL {LATE_LIMIT}"))
    return t.groupBy(F.window("msg_ts", "1 hour").alias("w")).agg(
        F.count(F.when(~untimed & ~late, 1)).alias("on_time"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(untimed, 1)).alias("untimed"),
    ).select(F.col("w.start").alias("hour"), "on_time", "late", "untimed")


def read_late_lines(spark: SparkSession, work: str) -> DataFrame:
    parts = read_parts(spark, work, "hour timestamp, on_time bigint, late bigint, untimed bigint")
    return parts.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("on_time", "late", "untimed")])


def hourly_visitors(lines: DataFrame) -> DataFrame:
    """``hour, views, sketch``: exact lines and a HyperLogLog sketch of distinct IPs."""
    return lines.groupBy(F.window("msg_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("views"), F.hll_sketch_agg(C.client_ip("line"), SKETCH_LOG_SIZE).alias("sketch")
    ).select(F.col("w.start").alias("hour"), "views", "sketch")


def read_hourly_visitors(spark: SparkSession, work: str) -> DataFrame:
    parts = read_parts(spark, work, "hour timestamp, views bigint, sketch binary")
    return parts.groupBy("hour").agg(
        F.sum("views").alias("views"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")
    )


# --- sessions ------------------------------------------------------------------


def session_parts(lines: DataFrame) -> DataFrame:
    """``ip, session_start, session_end, num`` for on-time lines with an IP."""
    t = on_time(lines).withColumn("ip", C.client_ip("line")).where(F.col("ip").isNotNull())
    return join_sessions(t.groupBy("ip", "event_time").agg(F.count(F.lit(1)).alias("num")).select(
        "ip", F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"), "num"))


def join_sessions(parts: DataFrame) -> DataFrame:
    """Unite an address's parts that are at most 30 minutes apart."""
    order = Window.partitionBy("ip").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.col("session_start").cast("double") - before.cast("double") > SESSION_IDLE)
    return (
        parts.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(order))
        .groupBy("ip", "_session").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("num").alias("num"))
        .drop("_session")
    )


def read_visitor_sessions(spark: SparkSession, work: str) -> DataFrame:
    return join_sessions(read_parts(spark, work, "ip string, session_start timestamp, session_end timestamp, num bigint"))


# --- ingestion -----------------------------------------------------------------


def land(new: DataFrame, landing: str, quarantine: str, batch_id: int) -> None:
    """Write a batch's decoded lines, and apart from them its messages without a value."""
    # Split by UTC day of arrival, so readers of a day range prune the other days' files.
    decode_messages(new).withColumn("msg_day", C.utc_date("msg_ts")).write.mode("overwrite").partitionBy("msg_day").parquet(
        f"{landing}/batch_id={batch_id}"
    )
    new.where(F.col("msg_value").isNull()).select(*MESSAGE_KEY, "msg_ts", decode_value("msg_key").alias("key")).write.mode(
        "overwrite"
    ).parquet(f"{quarantine}/batch_id={batch_id}")


def start_ingest(messages: DataFrame, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Land each message once (decoded); quarantine messages without a value."""

    def process(new: DataFrame, batch_id: int) -> None:
        land(new, f"{work}/landing", f"{work}/quarantine", batch_id)

    return start_arrivals(messages, MESSAGE_KEY, work, process, trigger)


def read_ingested(spark: SparkSession, work: str) -> DataFrame:
    landed = read_table_or_none(spark, f"{work}/landing")
    if landed is None:
        return spark.createDataFrame(
            [], "topic string, kafka_partition int, msg_offset bigint, msg_ts timestamp, key string, line string"
        )
    return landed.drop("batch_id", "msg_day")


# --- daily merge -----------------------------------------------------------------


def start_daily_merge(messages: DataFrame, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each batch's lines per IP to the totals of the days that it touches.

    The new totals of a day are written beside the old ones, so a stop at any point loses nothing,
    and a retried batch starts from the totals before it. Older ones are removed.
    """
    daily = CurrentTable(messages.sparkSession, f"{work}/daily")

    def process(new: DataFrame, batch_id: int) -> None:
        daily.add(daily_counts(decode_messages(new)), batch_id)

    return start_arrivals(messages, MESSAGE_KEY, work, process, trigger)


def daily_counts(lines: DataFrame) -> DataFrame:
    """``slice, ip, num``: lines per address and day of arrival, the slice being the day's number since 1970."""
    return lines.groupBy(time_slice("msg_ts", 86400).alias(SLICE), C.client_ip("line").alias("ip")).agg(F.count(F.lit(1)).alias("num"))


def read_daily_totals(spark: SparkSession, work: str) -> DataFrame:
    """``day, ip, num``: the newest totals of each day."""
    rows = CurrentTable(spark, f"{work}/daily").read()
    if rows is None:
        return spark.createDataFrame([], "day date, ip string, num bigint")
    return rows.select(F.date_from_unix_date(F.col(SLICE).cast("int")).alias("day"), "ip", "num")
