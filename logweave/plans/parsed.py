"""Reports over parsed access-log fields.

A data line does not start with '#', splits at single spaces into exactly
twelve fields, has a readable 'yyyy-MM-dd HH:mm:ss' time in fields 1-2, and
unsigned integers in fields 9-12. Every other line is a header, blank or
malformed line, which ``log_file_quality`` counts per delivered file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C

PARSED_COLUMNS = [
    "line_id", "file_name", "event_time", "method", "uri_stem", "client_ip", "user_agent",
    "referrer", "host", "status", "sc_bytes", "cs_bytes", "time_taken",
]

_TEXT_FIELDS = ["method", "uri_stem", "client_ip", "user_agent", "referrer", "host"]
_NUMBER_FIELDS = [("status", "int"), ("sc_bytes", "bigint"), ("cs_bytes", "bigint"), ("time_taken", "bigint")]


def _fields(line: str = "line") -> Column:
    return F.split(F.col(line), " ", -1)


def _number(field: Column, type_name: str) -> Column:
    return F.when(field.rlike(r"^\d+\z"), field.try_cast(type_name))


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Lines plus typed field columns and ``is_data`` (True for a data line).

    The line is split once into a named column that every field reads, so
    the split is not repeated per field.
    """
    split = lines.withColumn("_f", _fields())
    f = F.col("_f")
    cols = {"event_time": C.parse_utc_timestamp(F.concat_ws(" ", F.get(f, 0), F.get(f, 1)))}
    for i, name in enumerate(_TEXT_FIELDS, start=2):
        raw = F.get(f, i)
        value = F.when(raw != "-", raw)
        if name == "user_agent":
            value = F.translate(value, "+", " ")
        cols[name] = value
    for i, (name, type_name) in enumerate(_NUMBER_FIELDS, start=8):
        cols[name] = _number(F.get(f, i), type_name)
    cols["_n"] = F.size(f)
    parsed = split.withColumns(cols).drop("_f")
    is_data = (
        ~F.col("line").startswith("#")
        & (F.col("_n") == 12)
        & F.col("event_time").isNotNull()
        & F.col("status").isNotNull()
        & F.col("sc_bytes").isNotNull()
        & F.col("cs_bytes").isNotNull()
        & F.col("time_taken").isNotNull()
    )
    return parsed.withColumn("is_data", F.coalesce(is_data, F.lit(False))).drop("_n")


def parse_log_fields(lines: DataFrame) -> DataFrame:
    """One row per data line with its twelve typed fields; other lines dropped."""
    return with_parsed_fields(lines).where("is_data").select(*PARSED_COLUMNS)


def line_kind(lines: DataFrame) -> DataFrame:
    """Lines plus ``kind``: 'header', 'blank', 'data' or 'malformed', and event_time."""
    parsed = with_parsed_fields(lines)
    kind = (
        F.when(F.col("line").startswith("#"), F.lit("header"))
        .when(C.is_blank("line"), F.lit("blank"))
        .when(F.col("is_data"), F.lit("data"))
        .otherwise(F.lit("malformed"))
    )
    return parsed.withColumn("kind", kind)


def log_file_quality(lines: DataFrame) -> DataFrame:
    """Per file: line counts by kind and the first and last data-line time."""
    kinds = line_kind(lines)

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1))

    data_time = F.when(F.col("kind") == "data", F.col("event_time"))
    return kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n("header").alias("headers"),
        n("blank").alias("blanks"),
        n("data").alias("data_lines"),
        n("malformed").alias("malformed"),
        F.min(data_time).alias("first_time"),
        F.max(data_time).alias("last_time"),
    )


def bandwidth_by_ip(parsed: DataFrame) -> DataFrame:
    """Per client_ip field value (NULL is one group): requests and bytes."""
    return parsed.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sc_bytes").alias("sc_bytes"),
        F.sum("cs_bytes").alias("cs_bytes"),
    )


def traffic_by_hour(parsed: DataFrame) -> DataFrame:
    """Per hour of request time: views, distinct clients, errors, bytes sent.

    Distinct clients are counted from (hour, client) pairs aggregated first,
    so a busy client is combined inside each task before the shuffle.
    """
    per_client = parsed.groupBy(C.utc_hour("event_time").alias("hour"), "client_ip").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        F.sum("sc_bytes").alias("bytes_sent"),
    )
    return per_client.groupBy("hour").agg(
        F.sum("views").alias("views"),
        F.count("client_ip").alias("visitors"),
        F.sum("errors").alias("errors"),
        F.sum("bytes_sent").alias("bytes_sent"),
    )


def approx_time_taken_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour: exact line count and approximate p50, p95, p99 of time taken.

    ``percentile_approx`` keeps a bounded summary per task and merges them; its
    rank error is at most 1/accuracy of the hour's lines.
    """
    q = F.percentile_approx("time_taken", [0.5, 0.95, 0.99], accuracy)
    return (
        parsed.groupBy(C.utc_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("hour", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )
