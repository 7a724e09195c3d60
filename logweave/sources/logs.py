"""Access-log lines, from raw text files or from a landed line table.

Reports never parse the line into fields first: they run their patterns over
the whole line, so header, blank and cut lines are read and counted like any
other. Nothing is skipped at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    Compressed log files cannot be split and a small file may hold a single
    row group, so the regex-heavy first stage would run in one task. Such
    input is repartitioned round-robin across all cores; input that already
    has enough splits (any large log) is left as it is and never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scan_log_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw log files as ``file_name, line``; every line kept, none skipped."""
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    return spread_input(lines)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed access-log lines: ``line_id, file_name, line_no, line``."""
    return spread_input(read_table(spark, data_dir, "weblog_lines"))
