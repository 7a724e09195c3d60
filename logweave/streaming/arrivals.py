"""Each message once, however late it arrives and however the input is cut.

What has come so far is kept as spans of message numbers: a topic partition without gaps needs one
row for a million messages. A micro-batch is compared with the spans that it touches and only its
new messages are passed on. What a job derives from them (counts, sums, sketches, session parts)
is stored and added up. Nothing waits for a watermark, so a backlog, a slow partition or a line
dated in the future loses nothing.

A batch that is repeated after a stop starts from what was stored before its first try.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from logweave.streaming.current import SLICE, CurrentTable, touched

#: Message numbers in a slice of the record.
SPAN_BLOCK = 1 << 20


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if nothing has been written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def with_block(messages: DataFrame, number: str) -> DataFrame:
    return messages.withColumn(SLICE, F.floor(F.col(number) / SPAN_BLOCK).cast("long"))


def unseen(messages: DataFrame, spans: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows of `messages` (with their block) whose number lies in none of the spans."""
    if spans is None:
        return messages
    *group, number = key
    m, s = messages.alias("m"), spans.alias("s")
    same = F.col(f"m.{SLICE}") == F.col(f"s.{SLICE}")
    for c in group:
        same = same & (F.col(f"m.{c}") == F.col(f"s.{c}"))
    return m.join(s, same & F.col(f"m.{number}").between(F.col("s.first"), F.col("s.last")), "left_anti")


def join_spans(messages: DataFrame, spans: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """`first, last` of each gapless run of numbers in `spans` and `messages` together, by group and block."""
    *group, number = key
    parts = messages.select(*group, SLICE, F.col(number).alias("first"), F.col(number).alias("last"))
    if spans is not None:
        parts = parts.unionByName(spans.select(*parts.columns))
    order = Window.partitionBy(*group, SLICE).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")
    runs = parts.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    return runs.groupBy(*group, SLICE, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def start_arrivals(
    messages: DataFrame,
    key: Sequence[str],
    work: str,
    process: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that calls `process(new_messages, batch_id)` for every batch with new ones.

    `key` names what identifies a message: any columns and, last, a number that counts up.
    `messages` may be any stream, live or captured. `trigger` goes to the stream's writer; the
    default is every 10 seconds.
    """
    seen = CurrentTable(messages.sparkSession, f"{work}/seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = with_block(batch.dropDuplicates(list(key)), key[-1]).persist()
        try:
            blocks = touched(new)
            if not blocks:
                return
            spans = seen.read(blocks, before=batch_id)
            rest = unseen(new, spans, key)
            process(rest.drop(SLICE), batch_id)
            seen.write(join_spans(rest, spans, key), batch_id)
        finally:
            new.unpersist()

    return start_batches(messages, work, handle, trigger)


def start_batches(messages: DataFrame, work: str, handle: Callable[[DataFrame, int], None], trigger: dict | None = None) -> StreamingQuery:
    """Start a query that hands every micro-batch to `handle` and keeps its progress under `work`."""
    return (
        messages.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**(trigger or {"processingTime": "10 seconds"})).start()
    )


def finish(query: StreamingQuery) -> None:
    """Wait until a query over all available input ends; raise what stopped it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
