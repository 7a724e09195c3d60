"""Per-window reports over a stream of log lines.

Lines fall into fixed windows of a time column (arrival time for topic messages). Every report
counts lines per key and then finishes on the counts (see ``plans.reports``), so for each batch
of new messages the stream

* counts the keys of *all* requested reports per window in one aggregation, using grouping sets;
* adds these counts to those stored for the same slice of time, an hour by default;
* finishes each report for the windows of these slices (top-k, shares, lookups) and replaces their
  rows in the report's table, so that a plain read gives each window once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.plans.reports import CountReport
from logweave.sinks.writer import run_together
from logweave.sources.messages import MESSAGE_KEY, decode_messages
from logweave.streaming.arrivals import read_table_or_none, start_arrivals
from logweave.streaming.current import SLICE, CurrentTable, time_slice, touched, write_slices

ARRIVAL_WINDOW = "10 seconds"
SLICE_SECONDS = 3600


def _key_alias(report: str, key: str) -> str:
    return f"{report}__{key}"


def _keep_alias(report: str) -> str:
    return f"{report}__keep"


def window_key_counts(
    lines: DataFrame,
    reports: Mapping[str, CountReport],
    time_col: str,
    window: str = ARRIVAL_WINDOW,
) -> DataFrame:
    """``window``, each report's key and keep columns, and ``num`` per window.

    Works on streaming and bounded DataFrames alike. A report's rows are those
    whose keep column is True (it is NULL in other reports' rows).
    """
    cols = [F.window(time_col, window).alias("window")]
    sets: list[list[str]] = []
    for name, rep in reports.items():
        if rep.explode and len(reports) > 1:
            raise ValueError(f"report {name} yields several rows per line; run it on its own")
        aliases = []
        for key, col in zip(rep.keys, rep.key_columns()):
            cols.append(col.alias(_key_alias(name, key)))
            aliases.append(_key_alias(name, key))
        keep = F.coalesce(rep.keep(), F.lit(False)) if rep.keep is not None else F.lit(True)
        cols.append(keep.alias(_keep_alias(name)))
        sets.append(["window", *aliases, _keep_alias(name)])
    projected = lines.select(*cols)
    if len(sets) == 1:
        return projected.groupBy(*sets[0]).agg(F.count(F.lit(1)).alias("num"))
    grouping = ["window"] + [c for s in sets for c in s[1:]]
    return projected.groupingSets(sets, *grouping).agg(F.count(F.lit(1)).alias("num"))


def report_slice(counts: DataFrame, name: str, report: CountReport) -> DataFrame:
    """``window_start, <keys>, num`` of one report from ``window_key_counts``."""
    return counts.where(F.col(_keep_alias(name))).select(
        F.col("window.start").alias("window_start"),
        *[F.col(_key_alias(name, k)).alias(k) for k in report.keys],
        "num",
    )


def write_window_batch(counts: DataFrame, reports: Mapping[str, CountReport], out_dir: str, slice_seconds: int = SLICE_SECONDS) -> None:
    """Finish every report for the windows in ``counts`` and write them to ``out_dir/<report>``.

    ``counts`` must hold whole slices of time: their rows replace those in the reports' tables.
    The counts are cached once; the report writes are independent Spark jobs and are submitted
    together, so a micro-batch's latency is that of its slowest report rather than the sum of all.
    """
    counts = counts.persist()

    def write(name: str, report: CountReport) -> None:
        rows = report.finish(report_slice(counts, name, report), ["window_start"])
        write_slices(rows.withColumn(SLICE, time_slice("window_start", slice_seconds)), f"{out_dir}/{name}", SLICE)

    try:
        run_together([lambda n=name, r=rep: write(n, r) for name, rep in reports.items()])
    finally:
        counts.unpersist()


def start_window_reports(
    messages: DataFrame,
    reports: Mapping[str, CountReport],
    work_dir: str,
    key: Sequence[str] = tuple(MESSAGE_KEY),
    time_col: str = "msg_ts",
    lines_of: Callable[[DataFrame], DataFrame] = decode_messages,
    window: str = ARRIVAL_WINDOW,
    trigger: dict | None = None,
    slice_seconds: int = SLICE_SECONDS,
) -> StreamingQuery:
    """Start the query that keeps each report's table in ``work_dir/out`` up to date.

    ``messages`` may come from Kafka or from captured files; ``lines_of`` turns
    new messages into lines. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: every 10 seconds). A batch writes
    whole slices of ``slice_seconds``, a multiple of the window: short ones suit a
    live topic, long ones a backfill. It must stay the same for a ``work_dir``.
    """
    stored, out = CurrentTable(messages.sparkSession, f"{work_dir}/counts"), f"{work_dir}/out"

    def process(new: DataFrame, batch_id: int) -> None:
        counts = window_key_counts(lines_of(new), reports, time_col, window).withColumn("_start", F.col("window.start"))
        counts = counts.withColumn(SLICE, time_slice("_start", slice_seconds)).drop("_start").persist()
        try:
            slices = touched(counts)
            if not slices:
                return
            before, total = stored.read(slices, before=batch_id), counts
            if before is not None:
                parts = counts.unionByName(before)
                total = parts.groupBy(*[c for c in counts.columns if c != "num"]).agg(F.sum("num").alias("num"))
            total = total.persist()
            write_window_batch(total.drop(SLICE), reports, out, slice_seconds)
            stored.write(total, batch_id)
            total.unpersist()
        finally:
            counts.unpersist()

    return start_arrivals(messages, key, work_dir, process, trigger)


def ensure_report_tables(
    messages: DataFrame,
    reports: Mapping[str, CountReport],
    out_dir: str,
    time_col: str = "msg_ts",
    lines_of: Callable[[DataFrame], DataFrame] = decode_messages,
) -> None:
    """Write empty tables for reports without rows so far, so that they can be read."""
    spark = messages.sparkSession
    missing = [n for n in reports if read_table_or_none(spark, f"{out_dir}/{n}") is None]
    if missing:
        counts = window_key_counts(lines_of(spark.createDataFrame([], messages.schema)), reports, time_col)
        for name in missing:
            reports[name].finish(report_slice(counts, name, reports[name]), ["window_start"]).write.mode("overwrite").parquet(f"{out_dir}/{name}/{SLICE}=0")


def read_window_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current rows of one report written by the windowed stream."""
    return spark.read.parquet(f"{out_dir}/{name}").drop(SLICE)


def window_summary(spark: SparkSession, out_dir: str, names: Sequence[str]) -> DataFrame:
    """``report, window_start, rows_written, num_total`` for each report and window."""
    parts = []
    for name in names:
        rows = read_window_report(spark, out_dir, name)
        parts.append(
            rows.groupBy("window_start").agg(
                F.count(F.lit(1)).alias("rows_written"), F.sum("num").cast("bigint").alias("num_total")
            ).select(F.lit(name).alias("report"), "window_start", "rows_written", "num_total")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
