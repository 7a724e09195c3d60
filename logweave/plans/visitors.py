"""Visitor counts: page views and distinct client IPs per day.

A line's day is the UTC date of the time written at its start; lines without
a readable time are skipped. A line's client is the first dotted quad in it.
Distinct counts are computed from (day, ip) pairs aggregated first, so the
shuffle carries one row per pair per task, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.plans.reports import unique_visitors_by


def with_event_day(lines: DataFrame) -> DataFrame:
    """Timed lines: ``line``, ``event_time`` and its UTC ``day``."""
    et = C.line_event_time("line")
    return (
        lines.select("line", et.alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .select("line", "event_time", C.utc_date("event_time").alias("day"))
    )


def unique_visitors(lines: DataFrame) -> DataFrame:
    """Per day: ``views`` (lines) and ``visitors`` (distinct non-NULL IPs)."""
    return unique_visitors_by().run(with_event_day(lines), by=["day"]).select("day", "views", "visitors")


def approx_unique_visitors_daily(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact views and a HyperLogLog++ estimate of distinct IPs.

    One pass with bounded memory per group: no (day, ip) pairs are shuffled,
    only fixed-size sketches. ``rsd`` is the relative standard deviation.
    """
    timed = with_event_day(lines).select("day", C.client_ip("line").alias("ip"))
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("views"), F.approx_count_distinct("ip", rsd).alias("visitors")
    )


def first_seen_visitors_daily(lines: DataFrame) -> DataFrame:
    """Per day: IPs first seen that day in the whole log, and all IPs seen that day."""
    pairs = (
        with_event_day(lines)
        .select("day", C.client_ip("line").alias("ip"))
        .where(F.col("ip").isNotNull())
        .groupBy("day", "ip")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .drop("_lines")
    )
    first_day = F.min("day").over(Window.partitionBy("ip"))
    return (
        pairs.withColumn("first_day", first_day)
        .groupBy("day")
        .agg(
            F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_visitors"),
            F.count(F.lit(1)).alias("visitors"),
        )
    )
