"""Log files as they are delivered: a numbered line table, and a history of usage by day.

Both jobs may run as often as wanted, over any mix of new, known and changed files. What a file
adds is kept apart from other files, so a file delivered again replaces its own share, and a
run that stopped half-way is made good by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions.patterns import DEFAULT_SITE
from logweave.operators.lookup import bounded_broadcast
from logweave.session import materialize
from logweave.streaming.arrivals import read_table_or_none
from logweave.streaming.current import SLICE, CurrentTable, touched, write_slices

#: Lines of one file have ids in a range of their own: 134 million files of up to 68 billion lines.
_LINE_BITS = 36
#: Parts of the history that are rewritten on their own.
_HISTORY_PARTS = 64


def _below(path: Column, folder: str) -> Column:
    """A file's path below `folder`."""
    return F.substring_index(path, folder.rstrip("/").split(":", 1)[-1] + "/", -1)


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """`path, file_name, size, modified` of all files below a folder; their contents aren't read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return found.select("path", _below(F.col("path"), folder).alias("file_name"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def numbered_lines(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """`file_name, line_no, line` of files below `folder`. Only a line feed ends a line.

    A large file is read in splits by several tasks. Counting the lines of each split gives the
    number with which the next one starts.
    """
    address = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))  # blanks and other signs are escaped there
    text = spark.read.text(paths, lineSep="\n").select(
        _below(address, folder).alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    splits = materialize(text.groupBy("file_name", "start").agg(F.count("*").alias("n"), F.min("place").alias("first")), "log_splits")
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file_name", "start", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return text.join(bounded_broadcast(splits), ["file_name", "start"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def load_log_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Bring the line table in `store` up to date with the files below `folder`, and return it.

    The table (`file_name, line_no, line_id, line`) lies in `store/lines`. Files whose size and
    time of change are known aren't read; a changed one replaces its own lines. A file keeps its
    range of ids for ever. Lines of files that are no longer in the folder stay.
    """
    ledger = CurrentTable(spark, f"{store}/files")
    known = ledger.read()
    if known is None:
        known = spark.createDataFrame([], "file_name string, size long, modified timestamp, file_no long, slice int")
    known = materialize(known.drop(SLICE), "known_files")
    files = delivered_files(spark, folder)
    last = known.agg(F.coalesce(F.max("file_no"), F.lit(-1))).first()[0]
    fresh = files.join(known, "file_name", "left_anti").select("file_name", (F.row_number().over(Window.orderBy("file_name")) + last).alias("file_no"))
    changed = files.join(known.select("file_name", "size", "modified"), ["file_name", "size", "modified"], "left_anti")
    due = materialize(changed.join(known.select("file_name", "file_no").unionByName(fresh), "file_name"), "due_files")
    paths = [r["path"] for r in due.select("path").collect()]  # as many as Spark lists on the driver anyway
    if paths:
        # numbers are given out before any line is written, so that a stop can't give one to two files
        version, others = ledger.newest() + 1, known.join(due, "file_name", "left_anti")
        waiting = due.withColumn("size", F.lit(-1).cast("long")).select(*others.columns)
        ledger.write(others.unionByName(waiting).withColumn(SLICE, F.lit(0)), version)
        lines = numbered_lines(spark, folder, paths).join(bounded_broadcast(due.select("file_name", "file_no")), "file_name")
        line_id = F.shiftleft(F.col("file_no"), _LINE_BITS) + F.col("line_no")
        write_slices(lines.select("file_name", "line_no", line_id.alias("line_id"), "line", "file_no"), f"{store}/lines", "file_no")
        ledger.write(others.unionByName(due.select(*others.columns)).withColumn(SLICE, F.lit(0)), version + 1)
    loaded = read_table_or_none(spark, f"{store}/lines")
    if loaded is None:
        return spark.createDataFrame([], "file_name string, line_no long, line_id long, line string")
    return loaded.select("file_name", "line_no", "line_id", "line")


def usage_of_files(lines: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """`file_name, day, report, label, num`: lines by search, navigation and referral label."""
    labels = F.array(*[
        F.struct(F.lit(name).alias("report"), label.alias("label"))
        for name, label in (("search", C.search_label("line", site)), ("navigation", C.navigation_label("line", site)), ("referral", C.referral_type("line")))
    ])
    timed = lines.select("file_name", C.line_event_time("line").alias("at"), F.inline(labels)).where("label is not null")
    return timed.groupBy("file_name", C.utc_date("at").alias("day"), "report", "label").agg(F.count("*").alias("num"))


def add_to_history(lines: DataFrame, store: str, site: str = DEFAULT_SITE) -> None:
    """Add the files in `lines` (`file_name, line`) to the history in `store`, or replace their share of it.

    Shares are kept by file. The parts of the store that hold these files are written anew beside
    the old ones and count once they are complete, so a stop leaves each part as it was or as it
    should be; delivering the same files again completes the rest.
    """
    table = CurrentTable(lines.sparkSession, store)
    part = F.pmod(F.xxhash64("file_name"), F.lit(_HISTORY_PARTS)).cast("int").alias(SLICE)
    shares = materialize(usage_of_files(lines, site).select("*", part), "usage")
    files = materialize(lines.select("file_name").distinct().select("*", part), "delivered")  # also those without any label
    old = table.read(touched(files))
    if old is not None:
        shares = shares.unionByName(old.join(bounded_broadcast(files.select("file_name")), "file_name", "left_anti"))
    table.write(shares, table.newest() + 1)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """`day, report, label, num` over all files delivered so far."""
    shares = CurrentTable(spark, store).read()
    if shares is None:
        return spark.createDataFrame([], "day date, report string, label string, num long")
    return shares.groupBy("day", "report", "label").agg(F.sum("num").alias("num"))
