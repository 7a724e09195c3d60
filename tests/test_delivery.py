"""What came on the topic, for every order, cut and restart; and how little a batch needs to read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.jobs import streams as S
from logweave.plans.sql import reference_sql
from logweave.sources.messages import MESSAGE_SCHEMA, read_topic_stream
from logweave.streaming import delivery as D
from logweave.streaming.arrivals import finish, join_spans
from logweave.streaming.current import SLICE, CurrentTable
from tests.test_streams import feed_by_partition

def _want(messages):
    messages.createOrReplaceTempView("log_messages")
    return sorted(tuple(r) for r in messages.sparkSession.sql(reference_sql("topic_delivery_audit")).collect())


def _got(df):
    return sorted(tuple(r) for r in df.collect())


def test_audit_equals_one_aggregation_over_all_rows(spark, odd):
    assert _got(S.topic_delivery_audit(spark, odd)) == _want(spark.read.parquet(os.path.join(odd, "log_messages.parquet")))


def _messages(spark, offsets, partition=0):
    """Messages made up for the test; every fifth is empty."""
    rows = [("weblog", partition, o, None, None if o % 5 == 0 else b"line") for o in offsets]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_key binary, msg_value binary").withColumn(
        "msg_ts", F.timestamp_seconds(F.lit(1_793_000_000) + F.col("msg_offset"))
    ).select(*MESSAGE_SCHEMA.names)


PARTS = [[7, 8, 9, 12], [1, 2, 2, 30], [8, 12, 10], [(1 << 20) + 1, 11, 3], [1, (1 << 20) - 1]]


def test_late_repeated_and_missing_messages_over_restarts(spark, scratch_dir):
    feed, work = f"{scratch_dir}/feed", f"{scratch_dir}/work"
    for i, offsets in enumerate(PARTS):
        _messages(spark, offsets).coalesce(1).write.parquet(f"{feed}/part{i}")
        finish(D.start_delivery_audit(read_topic_stream(spark, f"{feed}/part*"), work, S.AVAILABLE_NOW))
        assert _got(D.read_delivery_audit(spark, work)) == _want(spark.read.parquet(*[f"{feed}/part{k}" for k in range(i + 1)]))
    gaps = _got(D.read_missing_messages(spark, work))
    assert gaps == [("weblog", 0, a, b) for a, b in ((4, 6), (13, 29), (31, (1 << 20) - 2), (1 << 20, 1 << 20))]


def test_a_batch_stopped_before_its_end_counts_once(spark, scratch_dir, monkeypatch):
    feed, work = f"{scratch_dir}/feed", f"{scratch_dir}/work"
    _messages(spark, [1, 2, 4]).coalesce(1).write.parquet(f"{feed}/part0")
    run = lambda: finish(D.start_delivery_audit(read_topic_stream(spark, f"{feed}/part*"), work, S.AVAILABLE_NOW))
    run()
    _messages(spark, [2, 3]).coalesce(1).write.parquet(f"{feed}/part1")
    with monkeypatch.context() as m:
        m.setattr(D, "join_spans", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    run()
    assert _got(D.read_delivery_audit(spark, work)) == _want(spark.read.parquet(f"{feed}/part0", f"{feed}/part1"))


def test_topic_cut_by_partition(spark, sf0001, scratch_dir):
    records = spark.read.parquet(os.path.join(sf0001, "log_messages.parquet"))
    for feed in feed_by_partition(records, os.path.join(scratch_dir, "feed")):
        finish(D.start_delivery_audit(read_topic_stream(spark, feed, max_files_per_trigger=1), f"{scratch_dir}/work", S.AVAILABLE_NOW))
    assert _got(D.read_delivery_audit(spark, f"{scratch_dir}/work")) == _want(records)


def test_the_record_stays_small_however_many_batches_came(spark, scratch_dir):
    """Forty batches leave one span and two versions of it."""
    seen, key = CurrentTable(spark, f"{scratch_dir}/seen"), ["partition", "number"]
    for batch in range(40):
        new = spark.range(batch * 10, batch * 10 + 10).select(F.lit(0).alias("partition"), F.col("id").alias("number"), F.lit(0).cast("long").alias(SLICE))
        seen.write(join_spans(new, seen.read([0], before=batch), key), batch)
    assert [(r["first"], r["last"]) for r in seen.read().collect()] == [(0, 399)]
    assert sorted(f for f in os.listdir(f"{scratch_dir}/seen/{SLICE}=0") if f.startswith("batch")) == ["batch_id=38", "batch_id=39"]
