"""Stateful streams against batch computations of the same definitions."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.jobs import streams as S
from logweave.plans import reports as R
from logweave.jobs.streams import AVAILABLE_NOW
from logweave.sources.messages import read_topic_stream, topic_lines_batch
from logweave.streaming import events as E
from logweave.streaming.arrivals import finish
from logweave.streaming.windowed import ARRIVAL_WINDOW
from tests.compare import spark_rows
from tests.test_streams import feed_by_partition


def _same(a, b):
    _, ra = spark_rows(a)
    _, rb = spark_rows(b)
    assert Counter(ra) == Counter(rb), (len(ra), len(rb), list((Counter(ra) - Counter(rb)).elements())[:3])
    return len(ra)


def _decoded(spark, data_dir):
    return topic_lines_batch(spark, S.captured_topic(data_dir))


def test_event_time_page_views(spark, odd):
    got = S.event_time_page_views_stream(spark, odd)
    assert _same(got, E.event_time_page_views(_decoded(spark, odd))) > 0


def test_late_lines(spark, odd):
    got = S.late_lines_stream(spark, odd)
    want = E.late_lines(topic_lines_batch(spark, S.captured_topic(odd)))
    assert _same(got, want) > 0
    totals = got.agg(F.sum(F.col("on_time") + F.col("late") + F.col("untimed"))).first()[0]
    assert totals == topic_lines_batch(spark, S.captured_topic(odd)).count()


def test_hourly_visitors_within_five_percent(spark, sf001):
    got = {r["hour"]: r for r in S.approx_unique_visitors_hourly_stream(spark, sf001).collect()}
    lines = topic_lines_batch(spark, S.captured_topic(sf001)).withColumn("ip", F.regexp_extract("line", r"(?:\d{1,3}\.){3}\d{1,3}", 0))
    exact = lines.groupBy(F.window("msg_ts", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct(F.nullif("ip", F.lit(""))).alias("visitors")
    ).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[r["hour"]]
        assert g["views"] == r["views"]
        assert abs(g["visitors"] - r["visitors"]) <= 0.05 * r["visitors"]


def test_sessions_match_brute_force(spark, odd):
    got = sorted(tuple(r) for r in S.visitor_sessions_stream(spark, odd).collect())
    timed = E.on_time(_decoded(spark, odd)).select(
        F.regexp_extract("line", r"(?:\d{1,3}\.){3}\d{1,3}", 0).alias("ip"), "event_time"
    ).where(F.col("ip") != "")
    per_ip: dict[str, list] = {}
    for r in timed.collect():
        per_ip.setdefault(r["ip"], []).append(r["event_time"])
    want = []
    for ip, times in per_ip.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((ip, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((ip, start, prev, n))
    assert got == sorted(want)


def test_ingest_lands_each_message_once(spark, odd):
    got = S.ingest_log_messages(spark, odd)
    want = topic_lines_batch(spark, S.captured_topic(odd))
    assert _same(got.select(*want.columns), want) > 0


def test_daily_merge_equals_window_sums(spark, odd):
    got = S.page_views_daily_merge(spark, odd)
    lines = topic_lines_batch(spark, S.captured_topic(odd)).withColumn(
        "window_start", F.window("msg_ts", ARRIVAL_WINDOW).start
    )
    per_window = R.page_views_by_ip().run(lines, by=["window_start"])
    want = per_window.groupBy(F.to_date("window_start").alias("day"), "ip").agg(F.sum("num").alias("num"))
    assert _same(got, want) > 0


JOBS = {
    "event_time": (E.event_time_page_views, E.read_event_time_page_views, S.event_time_page_views_stream),
    "late_lines": (E.late_lines, E.read_late_lines, S.late_lines_stream),
    "hourly_visitors": (E.hourly_visitors, E.read_hourly_visitors, S.approx_unique_visitors_hourly_stream),
    "sessions": (E.session_parts, E.read_visitor_sessions, S.visitor_sessions_stream),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_cut_by_partition_with_a_restart_equals_one_run(spark, sf0001, scratch_dir, name):
    parts_of, read, job = JOBS[name]
    records = spark.read.parquet(os.path.join(sf0001, "log_messages.parquet"))
    work = os.path.join(scratch_dir, "work")
    for feed in feed_by_partition(records, os.path.join(scratch_dir, "feed")):
        finish(E.start_parts(read_topic_stream(spark, feed, max_files_per_trigger=1), work, parts_of, AVAILABLE_NOW))
    assert _same(read(spark, work), job(spark, sf0001)) > 0


def test_landing_and_daily_totals_cut_by_partition_with_a_restart(spark, sf0001, scratch_dir):
    records = spark.read.parquet(os.path.join(sf0001, "log_messages.parquet"))
    landing, daily = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "daily")
    for feed in feed_by_partition(records, os.path.join(scratch_dir, "feed")):
        for start, work in ((E.start_ingest, landing), (E.start_daily_merge, daily)):
            finish(start(read_topic_stream(spark, feed, max_files_per_trigger=1), work, AVAILABLE_NOW))
    want = topic_lines_batch(spark, S.captured_topic(sf0001))
    assert _same(E.read_ingested(spark, landing).select(*want.columns), want) > 0
    assert _same(E.read_daily_totals(spark, daily), S.page_views_daily_merge(spark, sf0001)) > 0


def _messages(spark, path, rows):
    """Topic messages made up for the test: offset, arrival and line."""
    spark.createDataFrame(rows, "msg_offset long, at string, line string").select(
        F.lit("weblog").alias("topic"), F.lit(0).alias("kafka_partition"), "msg_offset", F.lit(None).cast("binary").alias("msg_key"),
        F.col("line").cast("binary").alias("msg_value"), F.to_timestamp("at").alias("msg_ts"),
    ).coalesce(1).write.parquet(path)


def test_a_line_dated_in_the_future_costs_no_others(spark, scratch_dir):
    line = "{} GET /x 10.0.0.1"
    _messages(spark, f"{scratch_dir}/feed/part0", [(0, "2026-11-02 10:00:00", line.format("2036-01-01 00:00:00"))])
    _messages(spark, f"{scratch_dir}/feed/part1", [(i, f"2026-11-02 10:0{i}:00", line.format(f"2026-11-02 10:0{i}:00")) for i in (1, 2)])
    _messages(spark, f"{scratch_dir}/feed/part2", [(i, f"2026-11-02 10:0{i}:00", line.format(f"2026-11-02 10:0{i}:00")) for i in (3, 4)])
    messages = read_topic_stream(spark, f"{scratch_dir}/feed/part*", max_files_per_trigger=1)
    for parts_of, read, rows in ((E.event_time_page_views, E.read_event_time_page_views, 2), (E.session_parts, E.read_visitor_sessions, 2)):
        work = f"{scratch_dir}/{parts_of.__name__}"
        finish(E.start_parts(messages, work, parts_of, AVAILABLE_NOW))
        got = [r["num"] for r in read(spark, work).collect()]
        assert sum(got) == 5 and len(got) == rows


def test_daily_totals_survive_a_stop_while_they_are_written(spark, scratch_dir, monkeypatch):
    """The second batch fails after its totals are written; the restart counts it once."""
    _messages(spark, f"{scratch_dir}/feed/part0", [(0, "2026-11-02 10:00:00", "a 10.0.0.1")])
    work = f"{scratch_dir}/work"
    finish(E.start_daily_merge(read_topic_stream(spark, f"{scratch_dir}/feed/part*"), work, AVAILABLE_NOW))
    _messages(spark, f"{scratch_dir}/feed/part1", [(1, "2026-11-02 11:00:00", "b 10.0.0.1")])
    real = E.start_arrivals

    def failing(messages, key, work, process, trigger):
        def stop(new, batch_id):
            process(new, batch_id)
            raise RuntimeError("stopped for the test")
        return real(messages, key, work, stop, trigger)

    with monkeypatch.context() as m:
        m.setattr(E, "start_arrivals", failing)
        with pytest.raises(Exception, match="stopped for the test"):
            finish(E.start_daily_merge(read_topic_stream(spark, f"{scratch_dir}/feed/part*"), work, AVAILABLE_NOW))
    finish(E.start_daily_merge(read_topic_stream(spark, f"{scratch_dir}/feed/part*"), work, AVAILABLE_NOW))
    assert [r["num"] for r in E.read_daily_totals(spark, work).collect()] == [2]
