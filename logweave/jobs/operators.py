"""Single-operator jobs: each applies one building block to a whole table.

They expose the per-line and per-table steps the reports are made of
(extraction, labelling, lookups, aggregation helpers, sources and sinks) as
jobs of their own, over every row of the data folder's tables, so each step
can be inspected, materialised or checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.jobs.batch import boards_of, output_dir
from logweave.operators.aggregate import count_by_key, grand_total
from logweave.operators.lookup import join_board_lookup
from logweave.plans import reports as R
from logweave.session import new_work_dir
from logweave.sinks.writer import stringify, write_report
from logweave.sources.logs import log_lines, read_table
from logweave.streaming.arrivals import finish, read_table_or_none


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards reduced to the three columns the reports use, in report order."""
    return boards_of(spark, data_dir).select("id", "name", "rank")


def filter_nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that are not zero-length (whitespace-only lines stay)."""
    return log_lines(spark, data_dir).where(F.col("line") != "").select("line_id", "line")


def filter_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose board id extraction matched, with the id."""
    return (
        log_lines(spark, data_dir)
        .select("line_id", C.board_id("line").alias("board_id"))
        .where(F.col("board_id").isNotNull())
    )


def classify_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Navigation label of every line (first matching rule; NULL if none)."""
    return log_lines(spark, data_dir).select("line_id", C.navigation_label("line").alias("type"))


def flag_has_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """'inDirect' or 'direct' for every line."""
    return log_lines(spark, data_dir).select("line_id", C.referral_type("line").alias("type"))


def extract_client_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines(spark, data_dir).select("line_id", C.client_ip("line").alias("ip"))


def extract_first_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines(spark, data_dir).select("line_id", C.first_url("line").alias("url"))


def extract_article_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines(spark, data_dir).select("line_id", C.article_url("line").alias("url"))


def extract_board_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_lines(spark, data_dir).select("line_id", C.board_id("line").alias("board_id"))


def encode_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's client IP and its folded number."""
    ip = C.client_ip("line")
    return log_lines(spark, data_dir).select("line_id", ip.alias("ip"), C.fold_ipv4(ip).alias("ip_num"))


def split_trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-file lines trimmed, split on tabs, each field trimmed."""
    fields = F.transform(F.split(C.trim_control("line"), "\t", -1), lambda f: C.trim_control(f))
    return read_table(spark, data_dir, "ip_range_lines").select("line_no", fields.alias("fields"))


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of each line of the typed feed."""
    return read_table(spark, data_dir, "socket_lines").select(
        "line_id", F.explode(C.split_words("line")).alias("word")
    )


def join_board_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with a known board id, joined to that board."""
    ids = filter_matched(spark, data_dir).withColumnRenamed("board_id", "id")
    return join_board_lookup(ids, boards_of(spark, data_dir)).select("line_id", "id", "name", "rank")


def count_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per referral type."""
    return count_by_key(log_lines(spark, data_dir).select(C.referral_type("line").alias("type")), ["type"])


def grand_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of per-IP line counts: the number of log lines, as one row."""
    counts = R.page_views_by_ip().counts(log_lines(spark, data_dir))
    return spark.range(1).select(grand_total(counts).cast("bigint").alias("num"))


def stringify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hits-per-IP report with every value as text."""
    return stringify(R.page_views_by_ip().run(log_lines(spark, data_dir)), ["ip", "num"])


def sink_append_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the text form of hits per IP to a report table, once per run.

    Each run writes under its own ``run=`` folder of a fixed table, so reruns
    add a new run instead of mixing rows; the latest run is returned.
    """
    table = output_dir(spark, "sink_append_report", data_dir)
    run = new_work_dir(spark, "run").rsplit("/", 1)[-1]
    report = stringify_report(spark, data_dir).withColumn("run", F.lit(run))
    write_report(report, table, fmt="json", mode="append", partition_by=["run"])
    written = spark.read.schema("ip string, num string, run string").json(table)
    return written.where(F.col("run") == run).select("ip", "num")


def source_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the typed line feed from a file stream, every line once."""
    from logweave.jobs.streams import SOCKET_SCHEMA, captured_socket

    work = new_work_dir(spark, "source_line_stream")
    feed = spark.readStream.schema(SOCKET_SCHEMA).parquet(captured_socket(data_dir))

    def start():
        return (
            feed.writeStream.format("parquet")
            .option("path", f"{work}/lines")
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    finish(start())
    landed = read_table_or_none(spark, f"{work}/lines")
    return landed if landed is not None else spark.createDataFrame([], SOCKET_SCHEMA)
