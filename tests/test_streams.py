"""Streams against the same reports computed per window in batch.

A stream over captured topic files must give, for every 10-second arrival
window, exactly the rows of the batch report over that window's lines, and
must give the same result however the input is cut into micro-batches and
however often the job stops and resumes.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.jobs import streams as S
from logweave.plans import reports as R
from logweave.sources.messages import topic_lines_batch
from logweave.streaming.windowed import ARRIVAL_WINDOW, read_window_report, write_window_batch, window_key_counts
from tests.compare import spark_rows
from collections import Counter


def _batch_per_window(spark, data_dir, report):
    lines = topic_lines_batch(spark, S.captured_topic(data_dir)).withColumn(
        "window_start", F.window("msg_ts", ARRIVAL_WINDOW).start
    )
    return report.run(lines, by=["window_start"]).select("window_start", *report.columns)


def _same(a, b):
    _, ra = spark_rows(a)
    _, rb = spark_rows(b)
    assert Counter(ra) == Counter(rb), (len(ra), len(rb), list((Counter(ra) - Counter(rb)).elements())[:3])
    return len(ra)


STREAM_REPORTS = {
    "page_views_by_ip_stream": (S.page_views_by_ip_stream, lambda s, d: R.page_views_by_ip()),
    "direct_vs_referred_stream": (S.direct_vs_referred_stream, lambda s, d: R.direct_vs_referred()),
    "suspicious_ips_stream": (S.suspicious_ips_stream, lambda s, d: R.suspicious_ips(10)),
    "suspicious_ips_top3_stream": (S.suspicious_ips_top3_stream, lambda s, d: R.suspicious_ips(3)),
    "top_articles_stream": (S.top_articles_stream, lambda s, d: R.top_articles()),
    "search_usage_stream": (S.search_usage_stream, lambda s, d: R.search_usage()),
    "navigation_usage_stream": (S.navigation_usage_stream, lambda s, d: R.navigation_usage()),
    "unique_visitors_stream": (S.unique_visitors_stream, lambda s, d: R.unique_visitors_by()),
    "urls_by_visitor_stream": (S.urls_by_visitor_stream, lambda s, d: R.urls_by_visitor()),
    "geo_traffic_share_stream": (
        S.geo_traffic_share_stream,
        lambda s, d: R.geo_traffic_share(S.ranges_of(s, d)),
    ),
    "geo_share_by_location_stream": (
        S.geo_share_by_location_stream,
        lambda s, d: R.geo_share_by_location(S.ranges_of(s, d)),
    ),
    "board_page_views_stream": (
        S.board_page_views_stream,
        lambda s, d: R.board_page_views(S.boards_of(s, d)),
    ),
}


@pytest.mark.parametrize("name", sorted(STREAM_REPORTS))
def test_stream_matches_batch_per_window(spark, odd, name):
    job, report = STREAM_REPORTS[name]
    n = _same(job(spark, odd), _batch_per_window(spark, odd, report(spark, odd)))
    assert n > 0


def feed_by_partition(records, feed):
    """Files in the order of topic partitions, not of time; yields after the second and the last."""
    keys = sorted(tuple(r) for r in records.select("topic", "kafka_partition").distinct().collect())
    assert len(keys) >= 4
    for i, (topic, partition) in enumerate(keys):
        records.where((F.col("topic") == topic) & (F.col("kafka_partition") == partition)).coalesce(1).write.parquet(os.path.join(feed, f"part{i:02}"))
        if i == 1 or i == len(keys) - 1:
            yield os.path.join(feed, "part*")


def test_topic_cut_by_partition_with_a_restart_equals_one_run(spark, sf0001, scratch_dir):
    reports = {
        "page_views_by_ip_stream": R.page_views_by_ip(), "suspicious_ips_stream": R.suspicious_ips(10),
        "direct_vs_referred_stream": R.direct_vs_referred(), "search_usage_stream": R.search_usage(),
    }
    records = spark.read.parquet(os.path.join(sf0001, "log_messages.parquet"))
    out = None
    for feed in feed_by_partition(records, os.path.join(scratch_dir, "feed")):
        out = S.run_topic_window_reports(spark, reports, feed, os.path.join(scratch_dir, "work"), max_files_per_trigger=1)
    for name, rep in reports.items():
        got = read_window_report(spark, out, name).select("window_start", *rep.columns)
        assert _same(got, _batch_per_window(spark, sf0001, rep)) > 0


def test_words_cut_out_of_order_equal_one_run(spark, sf0001, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    lines = spark.read.parquet(os.path.join(sf0001, "socket_lines.parquet"))
    for i in (2, 0, 3, 1):
        lines.where(F.col("line_id") % 4 == i).coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    stream = spark.readStream.schema(S.SOCKET_SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(feed, "part*"))
    got = S.run_word_count(spark, stream, os.path.join(scratch_dir, "work"))
    want = R.word_count().run(lines.withColumn("window_start", F.window("arrived_at", ARRIVAL_WINDOW).start), by=["window_start"])
    assert _same(got, want.select("window_start", "word", "num")) > 0


def test_retried_batch_replaces_its_rows(spark, odd, scratch_dir):
    reports = {"direct_vs_referred_stream": R.direct_vs_referred()}
    lines = topic_lines_batch(spark, S.captured_topic(odd))
    counts = window_key_counts(lines, reports, "msg_ts")
    write_window_batch(counts, reports, scratch_dir)
    first = read_window_report(spark, scratch_dir, "direct_vs_referred_stream").count()
    write_window_batch(counts, reports, scratch_dir)
    assert read_window_report(spark, scratch_dir, "direct_vs_referred_stream").count() == first


def test_stream_entry_points_summarise_each_report(spark, odd):
    summary = S.stream_traffic_reports(spark, odd)
    per_report = {r["report"]: r["total"] for r in summary.groupBy("report").agg(F.sum("num_total").alias("total")).collect()}
    lines = topic_lines_batch(spark, S.captured_topic(odd)).count()
    assert per_report["page_views_by_ip_stream"] == lines
    assert per_report["direct_vs_referred_stream"] == lines


def test_word_count_stream_matches_batch_per_window(spark, odd):
    got = S.stream_word_count(spark, odd)
    feed = spark.read.parquet(os.path.join(odd, "socket_lines.parquet")).withColumn(
        "window_start", F.window("arrived_at", ARRIVAL_WINDOW).start
    )
    want = R.word_count().run(feed, by=["window_start"]).select("window_start", "word", "num")
    assert _same(got, want) > 0
