"""Watching a topic for lost, repeated and empty messages.

Per topic and partition, the message numbers that came are kept as spans. A gap between spans is
a message that never came; it closes if the message comes later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.sources.messages import MESSAGE_KEY
from logweave.streaming.arrivals import join_spans, start_batches, unseen, with_block
from logweave.streaming.current import SLICE, CurrentTable, touched

PARTITION = ["topic", "kafka_partition"]
_EMPTY_AUDIT = (
    "topic string, kafka_partition int, first_offset bigint, last_offset bigint, messages bigint, missing bigint, "
    "replays bigint, empty bigint, last_ts timestamp"
)
_EMPTY_GAPS = "topic string, kafka_partition int, first_offset bigint, last_offset bigint"


def _sums(parts: DataFrame, *by: str) -> DataFrame:
    return parts.groupBy(*PARTITION, *by).agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("n_rows").alias("n_rows"),
        F.sum("messages").alias("messages"), F.sum("empty").alias("empty"), F.max("last_ts").alias("last_ts"),
    )


def start_delivery_audit(messages: DataFrame, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep count of what came on the topic; `messages` may be live or captured.

    Reading a batch again after a stop counts nothing twice, as it starts from the sums before it.
    """
    spark = messages.sparkSession
    seen, sums = CurrentTable(spark, f"{work}/seen"), CurrentTable(spark, f"{work}/sums")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("n_rows"), F.max(F.col("msg_value").isNull()).alias("no_value"), F.max("msg_ts").alias("last_ts"))
        rows = with_block(rows, "msg_offset").persist()
        try:
            blocks = touched(rows)
            if not blocks:
                return
            spans, before = seen.read(blocks, before=batch_id), sums.read(blocks, before=batch_id)
            new = unseen(rows, spans, MESSAGE_KEY)
            columns = [*PARTITION, SLICE, F.col("msg_offset").alias("first_offset"), F.col("msg_offset").alias("last_offset"), "last_ts"]
            none = F.lit(0).cast("long")
            came = rows.select(*columns, "n_rows", none.alias("messages"), none.alias("empty"))
            first = new.select(*columns, none.alias("n_rows"), F.lit(1).cast("long").alias("messages"), F.col("no_value").cast("long").alias("empty"))
            parts = _sums(came.unionByName(first), SLICE)
            if before is not None:
                parts = _sums(parts.unionByName(before), SLICE)
            sums.write(parts, batch_id)
            seen.write(join_spans(new, spans, MESSAGE_KEY), batch_id)
        finally:
            rows.unpersist()

    return start_batches(messages, work, handle, trigger)


def read_delivery_audit(spark: SparkSession, work: str) -> DataFrame:
    """One row per topic and partition: first and last number, messages, missing ones, replays and empty ones."""
    parts = CurrentTable(spark, f"{work}/sums").read()
    if parts is None:
        return spark.createDataFrame([], _EMPTY_AUDIT)
    return _sums(parts).select(
        *PARTITION, "first_offset", "last_offset", "messages", (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("n_rows") - F.col("messages")).alias("replays"), "empty", "last_ts",
    )


def read_missing_messages(spark: SparkSession, work: str) -> DataFrame:
    """`topic, kafka_partition, first_offset, last_offset` of each gap, to look for the messages elsewhere."""
    spans = CurrentTable(spark, f"{work}/seen").read()
    if spans is None:
        return spark.createDataFrame([], _EMPTY_GAPS)
    before = F.lag("last").over(Window.partitionBy(*PARTITION).orderBy("first"))  # a few spans each, not messages
    return spans.withColumn("_before", before).where("first > _before + 1").select(
        *PARTITION, (F.col("_before") + 1).alias("first_offset"), (F.col("first") - 1).alias("last_offset")
    )
