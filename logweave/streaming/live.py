"""One stream that keeps four tables of the live topic current.

The tables are landed lines, page views by written time, sessions, and daily totals. They are
plain Parquet tables in one folder: each row's key stands there once at any time. A batch
rewrites the days that it touches, and one that is repeated after a stop, wherever that was,
writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.sinks.writer import run_together
from logweave.sources.messages import MESSAGE_KEY, decode_messages
from logweave.streaming.arrivals import read_table_or_none, start_arrivals
from logweave.streaming.current import SLICE, CurrentTable, time_slice, touched, write_slices
from logweave.streaming.events import SESSION_IDLE, daily_counts, event_time_page_views, join_sessions, land, session_parts

LANDED, PAGE_VIEWS, SESSIONS, DAILY = "ingest_log_messages", "event_time_page_views_stream", "visitor_sessions_stream", "page_views_daily_merge"
TABLES = (LANDED, PAGE_VIEWS, SESSIONS, DAILY)
DAY = 86400
_SESSION = ["ip", "session_start", "session_end", "num"]


def start_live_tables(messages: DataFrame, out: str, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the tables in `out` current; `work` holds progress and what later batches need.

    `messages` may be live or captured. Both folders have to stay together over restarts.
    """
    spark = messages.sparkSession
    views, daily, sessions = (CurrentTable(spark, f"{work}/{name}") for name in (PAGE_VIEWS, DAILY, SESSIONS))

    def process(new: DataFrame, batch_id: int) -> None:
        new = new.persist()
        lines = decode_messages(new)
        seen = event_time_page_views(lines).withColumn(SLICE, time_slice("window_start", DAY))
        try:
            run_together([
                lambda: land(new, f"{out}/{LANDED}", f"{work}/quarantine", batch_id),
                lambda: views.add(seen, batch_id, lambda rows: write_slices(rows, f"{out}/{PAGE_VIEWS}", SLICE)),
                lambda: daily.add(daily_counts(lines), batch_id, lambda rows: write_slices(_with_day(rows), f"{out}/{DAILY}", SLICE)),
                lambda: add_sessions(session_parts(lines), sessions, f"{out}/{SESSIONS}", batch_id),
            ])
        finally:
            new.unpersist()

    return start_arrivals(messages, MESSAGE_KEY, work, process, trigger)


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.date_from_unix_date(F.col(SLICE).cast("int")))


def add_sessions(parts: DataFrame, stored: CurrentTable, path: str, batch_id: int) -> None:
    """Unite new parts of sessions with the sessions before this batch, and publish those that changed.

    Sessions are stored by the day of their end: those that a new part can touch end half an hour before
    it or later, so a live topic reads a day or two, however long a session lasts. They are published
    by the day of their start, so that a session that goes on keeps its place.
    """
    spark, parts = parts.sparkSession, parts.persist()
    earliest = parts.agg(F.min(F.unix_seconds("session_start"))).first()[0]
    if earliest is None:
        parts.unpersist()
        return
    days = [d for d in stored.slices() if d >= (earliest - SESSION_IDLE) // DAY]
    before = stored.read(days, before=batch_id)
    old = (spark.createDataFrame([], parts.schema) if before is None else before.where("ip is not null").select(_SESSION)).persist()
    now = join_sessions(parts.unionByName(old)).select(_SESSION).persist()
    try:
        start_day = time_slice("session_start", DAY)
        changed = now.join(old, _SESSION, "left_anti").withColumn(SLICE, start_day).persist()
        gone = old.join(now, _SESSION, "left_anti").withColumn(SLICE, start_day).persist()
        affected = touched(changed.unionByName(gone))
        published = read_table_or_none(spark, path)
        rows = changed
        if published is not None:
            outdated = changed.unionByName(gone).select("ip", "session_start").distinct()
            rows = published.where(F.col(SLICE).isin(affected)).join(outdated, ["ip", "session_start"], "left_anti").unionByName(changed)
        rows = rows.persist()
        write_slices(rows, path, SLICE)
        for day in set(affected) - set(touched(rows)):  # all its sessions now start earlier
            rows.drop(SLICE).limit(0).write.mode("overwrite").parquet(f"{path}/{SLICE}={day}")
        # A row without an address keeps the place of a day that may have no session left.
        kept = spark.createDataFrame([(d,) for d in days], f"{SLICE} long")
        stored.write(now.withColumn(SLICE, time_slice("session_end", DAY)).unionByName(kept, allowMissingColumns=True), batch_id)
        for table in (rows, changed, gone):
            table.unpersist()
    finally:
        for table in (now, old, parts):
            table.unpersist()


def live_table_sizes(spark: SparkSession, out: str) -> DataFrame:
    """`table_name, rows_stored, num_total` of each table; landed lines count one each."""
    sizes = spark.createDataFrame([], "table_name string, rows_stored long, num_total long")
    for name in TABLES:
        table = read_table_or_none(spark, f"{out}/{name}")
        if table is None:
            table = spark.createDataFrame([], "num long")
        num = F.count("*") if name == LANDED else F.coalesce(F.sum("num"), F.lit(0))
        sizes = sizes.unionByName(table.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_stored"), num.cast("long").alias("num_total")))
    return sizes
