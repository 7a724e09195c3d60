"""Streaming jobs over the log topic and the typed-word feed.

The topic is read from Kafka in production (``kafka=`` options) or from
captured copies of its records (parquet files matching
``<data_dir>/log_messages*.parquet``), which is how backfills and checks
replay it. The jobs here run over all captured messages and end; for a live
topic, give the same ``start_`` functions a Kafka stream and a trigger.

Every job writes under a fresh folder of the session's checkpoint root: the
streaming checkpoint (offsets, state) and the report tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logweave.jobs.batch import boards_of, lookups_of, ranges_of
from logweave.plans import reports as R
from logweave.plans.reports import CountReport
from logweave.session import new_work_dir
from logweave.sources.messages import read_topic_stream
from logweave.streaming import events as E
from logweave.streaming.arrivals import finish
from logweave.streaming.delivery import read_delivery_audit, start_delivery_audit
from logweave.streaming.windowed import ensure_report_tables, read_window_report, start_window_reports, window_summary

AVAILABLE_NOW = {"availableNow": True}
#: Days are the slices in which a backfill writes its windows.
BACKFILL_SLICE = 86400

SOCKET_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
    ]
)


def captured_topic(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/log_messages*.parquet"


def captured_socket(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/socket_lines*.parquet"


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured copy of the topic as a stream of messages."""
    return read_topic_stream(spark, path=captured_topic(data_dir))


def run_topic_window_reports(
    spark: SparkSession,
    reports: Mapping[str, CountReport],
    captured_path: str | None,
    work_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kafka: dict | None = None,
) -> str:
    """Run the windowed reports over the topic until it ends; return the output folder.

    With ``kafka`` options (see ``sources.messages.kafka_options``) and a
    repeating trigger it runs until it is stopped.
    """
    messages = read_topic_stream(spark, captured_path, kafka, max_files_per_trigger)
    slices = {"slice_seconds": BACKFILL_SLICE} if kafka is None else {}
    finish(start_window_reports(messages, reports, work_dir, trigger=trigger or AVAILABLE_NOW, **slices))
    ensure_report_tables(messages, reports, f"{work_dir}/out")
    return f"{work_dir}/out"


def _single(spark: SparkSession, data_dir: str, name: str, report: CountReport) -> DataFrame:
    out = run_topic_window_reports(spark, {name: report}, captured_topic(data_dir), new_work_dir(spark, name))
    return read_window_report(spark, out, name).select("window_start", *report.columns)


def page_views_by_ip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "page_views_by_ip_stream", R.page_views_by_ip())


def direct_vs_referred_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "direct_vs_referred_stream", R.direct_vs_referred())


def suspicious_ips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "suspicious_ips_stream", R.suspicious_ips(10))


def suspicious_ips_top3_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "suspicious_ips_top3_stream", R.suspicious_ips(3))


def top_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "top_articles_stream", R.top_articles())


def search_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "search_usage_stream", R.search_usage())


def navigation_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "navigation_usage_stream", R.navigation_usage())


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "unique_visitors_stream", R.unique_visitors_by())


def urls_by_visitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(spark, data_dir, "urls_by_visitor_stream", R.urls_by_visitor())


def geo_traffic_share_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = ranges_of(spark, data_dir)
    return _single(spark, data_dir, "geo_traffic_share_stream", R.geo_traffic_share(ranges))


def geo_share_by_location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = ranges_of(spark, data_dir)
    return _single(spark, data_dir, "geo_share_by_location_stream", R.geo_share_by_location(ranges))


def board_page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    boards = boards_of(spark, data_dir)
    return _single(spark, data_dir, "board_page_views_stream", R.board_page_views(boards))


def stream_traffic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per IP, direct versus referred and the ten busiest IPs, per window."""
    reports = {
        "page_views_by_ip_stream": R.page_views_by_ip(),
        "direct_vs_referred_stream": R.direct_vs_referred(),
        "suspicious_ips_stream": R.suspicious_ips(10),
    }
    out = run_topic_window_reports(spark, reports, captured_topic(data_dir), new_work_dir(spark, "stream_traffic_reports"))
    return window_summary(spark, out, list(reports))


def stream_enriched_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geo share, top articles, board hits, search and navigation usage, per window.

    The range and board tables are validated and materialised once, before
    the stream starts.
    """
    ranges, boards = lookups_of(spark, data_dir)
    reports = {
        "geo_traffic_share_stream": R.geo_traffic_share(ranges),
        "top_articles_stream": R.top_articles(),
        "board_page_views_stream": R.board_page_views(boards),
        "search_usage_stream": R.search_usage(),
        "navigation_usage_stream": R.navigation_usage(),
    }
    out = run_topic_window_reports(
        spark, reports, captured_topic(data_dir), new_work_dir(spark, "stream_enriched_reports")
    )
    return window_summary(spark, out, list(reports))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words typed into the line feed, per 10-second window of arrival."""
    work = new_work_dir(spark, "stream_word_count")
    feed = spark.readStream.schema(SOCKET_SCHEMA).parquet(captured_socket(data_dir))
    return run_word_count(spark, feed, work)


def run_word_count(spark: SparkSession, feed: DataFrame, work: str, trigger: dict | None = None) -> DataFrame:
    reports = {"stream_word_count": R.word_count()}
    finish(start_window_reports(feed, reports, work, ["line_id"], "arrived_at", lambda new: new, trigger=trigger or AVAILABLE_NOW, slice_seconds=BACKFILL_SLICE))
    ensure_report_tables(feed, reports, f"{work}/out", "arrived_at", lambda new: new)
    return read_window_report(spark, f"{work}/out", "stream_word_count").select("window_start", "word", "num")


# --- written times, hours, sessions and totals ------------------------------------


def _parts(spark: SparkSession, data_dir: str, name: str, parts_of: Callable, read: Callable) -> DataFrame:
    work = new_work_dir(spark, name)
    finish(E.start_parts(topic_messages(spark, data_dir), work, parts_of, AVAILABLE_NOW))
    return read(spark, work)


def event_time_page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, "event_time_page_views_stream", E.event_time_page_views, E.read_event_time_page_views)


def late_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, "late_lines_stream", E.late_lines, E.read_late_lines)


def approx_unique_visitors_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, "approx_unique_visitors_hourly_stream", E.hourly_visitors, E.read_hourly_visitors)


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, "visitor_sessions_stream", E.session_parts, E.read_visitor_sessions)


def ingest_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "ingest_log_messages")
    finish(E.start_ingest(topic_messages(spark, data_dir), work, AVAILABLE_NOW))
    return E.read_ingested(spark, work)


def page_views_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "page_views_daily_merge")
    finish(E.start_daily_merge(topic_messages(spark, data_dir), work, AVAILABLE_NOW))
    return E.read_daily_totals(spark, work)


def topic_delivery_audit(
    spark: SparkSession, data_dir: str | None = None, kafka: dict | None = None, trigger: dict | None = None, work: str | None = None
) -> DataFrame:
    """Lost, repeated and empty messages of each topic partition.

    Reads the captured topic, or a live one with `kafka` options and a repeating `trigger`; then it
    runs until it is stopped. With the same `work` folder it goes on where it ended.
    """
    work = work or new_work_dir(spark, "topic_delivery_audit")
    messages = read_topic_stream(spark, None if kafka else captured_topic(data_dir), kafka)
    finish(start_delivery_audit(messages, work, trigger or AVAILABLE_NOW))
    return read_delivery_audit(spark, work)
