"""The live tables, and range files that change under a running stream."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.jobs import live, streams as S
from logweave.sources.messages import read_topic_stream
from logweave.streaming import live as L
from logweave.streaming import locations
from logweave.streaming.arrivals import finish
from tests.compare import spark_rows
from tests.test_streams import feed_by_partition

ALONE = {L.LANDED: S.ingest_log_messages, L.PAGE_VIEWS: S.event_time_page_views_stream, L.SESSIONS: S.visitor_sessions_stream, L.DAILY: S.page_views_daily_merge}


def _messages(spark, path, rows):
    """Topic messages made up for the test: offset, arrival and line."""
    spark.createDataFrame(rows, "msg_offset long, at string, line string").select(
        F.lit("weblog").alias("topic"), F.lit(0).alias("kafka_partition"), "msg_offset", F.lit(None).cast("binary").alias("msg_key"),
        F.col("line").cast("binary").alias("msg_value"), F.to_timestamp("at").alias("msg_ts"),
    ).coalesce(1).write.parquet(path)


def _check(spark, out, data_dir):
    for name, job in ALONE.items():
        want = job(spark, data_dir)
        got = spark.read.parquet(f"{out}/{name}").select(want.columns)  # a plain read
        assert Counter(spark_rows(got)[1]) == Counter(spark_rows(want)[1]), name


def test_program_over_a_topic_cut_by_partition_gives_what_the_single_jobs_give(spark, odd, scratch_dir):
    out = f"{scratch_dir}/out"
    for feed in feed_by_partition(spark.read.parquet(f"{odd}/log_messages.parquet"), f"{scratch_dir}/feed"):
        live.main(["--captured", feed, "--most", "1", "--out", out, "--work", f"{scratch_dir}/work"])
    _check(spark, out, odd)
    sizes = {r["table_name"]: r for r in L.live_table_sizes(spark, out).collect()}
    assert sizes[L.LANDED]["rows_stored"] == sizes[L.LANDED]["num_total"] == sizes[L.DAILY]["num_total"] > 0


@pytest.mark.parametrize("broken", ["land", "add_sessions", "write_slices"])
def test_a_stop_between_the_tables_counts_nothing_twice(spark, scratch_dir, monkeypatch, broken):
    """Made-up lines; the last one joins two sessions over midnight, and the batch stops at one of the tables."""
    def at(i, time):
        return (i, time, f"{time} GET /x 10.0.0.1")

    feed, out, work = f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/work"

    def run():
        finish(L.start_live_tables(read_topic_stream(spark, f"{feed}/log_messages*.parquet"), out, work, S.AVAILABLE_NOW))

    _messages(spark, f"{feed}/log_messages0.parquet", [at(0, "2026-11-02 23:40:00"), at(1, "2026-11-03 00:20:00")])
    run()
    assert spark.read.parquet(f"{out}/{L.SESSIONS}").count() == 2
    _messages(spark, f"{feed}/log_messages1.parquet", [at(2, "2026-11-03 00:00:00")])
    real = getattr(L, broken)

    def fail(*args):
        real(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(L, broken, fail)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    run()
    _check(spark, out, feed)
    assert [r["num"] for r in spark.read.parquet(f"{out}/{L.SESSIONS}").collect()] == [3]


def test_no_messages(spark, scratch_dir):
    _messages(spark, f"{scratch_dir}/log_messages.parquet", [])
    assert {tuple(r) for r in live.live_topic_tables(spark, scratch_dir).collect()} == {(name, 0, 0) for name in L.TABLES}


def _ranges(spark, *places):
    """Range lines made up for the test: places of the address 10.0.0.1, the last without an end."""
    return spark.createDataFrame([(i, f"10.0.0.{i}\t10.0.0.{i}\t{p}") for i, p in enumerate(places, 1)] + [(9, "10.0.0.9")], "line_no long, line string")


def test_range_files_change_under_a_running_stream(spark, scratch_dir):
    ranges, feed, work = (f"{scratch_dir}/{x}" for x in ("ranges", "feed", "work"))
    spark.sparkContext._jvm.java.io.File(feed).mkdirs()

    def lines(i, hour):
        _messages(spark, f"{feed}/part{i}", [(i * 10 + k, f"2026-11-02 {hour}:30:00", line) for k, line in enumerate(("a 10.0.0.1", "b 10.0.0.2", "c"))])

    def places():
        return {(r["status"], r["location"]): r["num"] for r in locations.read_located_lines(spark, work).collect()}

    def start():
        messages = read_topic_stream(spark, f"{feed}/part*")
        return locations.start_located_lines(messages, ranges, work, {"processingTime": "0 seconds"})

    lines(0, 10)
    query = start()
    try:
        query.processAllAvailable()
        assert places() == {("unmatched", None): 2, ("no_ip", None): 1}  # nothing delivered yet
        locations.deliver_ranges(_ranges(spark, "Bern"), ranges)
        lines(1, 11)
        query.processAllAvailable()
        assert places() == {("matched", "Bern"): 2, ("unmatched", None): 2, ("no_ip", None): 2}
        locations.deliver_ranges(_ranges(spark, "Genf", "Chur"), ranges, dt.datetime(2026, 11, 2, 12))
        lines(2, 12)
        query.processAllAvailable()
        assert places() == {("matched", "Bern"): 2, ("matched", "Genf"): 1, ("matched", "Chur"): 1, ("unmatched", None): 2, ("no_ip", None): 3}
    finally:
        query.stop()
    locations.deliver_ranges(_ranges(spark, "Thun"), ranges, dt.datetime(2026, 11, 2, 11))  # late, for hours already counted
    lines(3, 10)
    query = start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert places() == {("matched", "Bern"): 2, ("matched", "Thun"): 1, ("matched", "Genf"): 1, ("matched", "Chur"): 1, ("unmatched", None): 3, ("no_ip", None): 4}
    with pytest.raises(ValueError, match="on the hour"):
        locations.deliver_ranges(_ranges(spark, "Bern"), ranges, dt.datetime(2026, 11, 2, 11, 30))
