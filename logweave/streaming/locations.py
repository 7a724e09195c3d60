"""Lines by place, with range files that are replaced while the stream runs.

Range files are delivered to a folder, each with the hour from which it is in force. A running
stream looks there with every batch. It keeps its lines as counts per address and hour, so a
file that is delivered late, for hours already counted, changes the places of these lines too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions import columns as C
from logweave.operators.lookup import bounded_broadcast, join_range_pieces, range_pieces
from logweave.sources.ip_ranges import load_ip_ranges
from logweave.sources.messages import MESSAGE_KEY, decode_messages
from logweave.streaming.arrivals import read_table_or_none, start_arrivals
from logweave.streaming.current import SLICE, CurrentTable, time_slice, touched, write_slices

HOUR = 3600
Delivery = tuple[int, int]  # hour from which it is in force, and its number among those for this hour

_PIECES = "start_num long, end_num long, location string, _bucket long, in_force long"


def deliver_ranges(range_lines: DataFrame, folder: str, in_force: dt.datetime | None = None) -> None:
    """Validate a range file and put it in force from a full hour on, by default from the start.

    It replaces the file before it, also one for the same hour. Streams see it once it is complete.
    Times without a zone are UTC.
    """
    seconds = 0
    if in_force:
        seconds = (in_force if in_force.tzinfo else in_force.replace(tzinfo=dt.timezone.utc)).timestamp()
    if seconds % HOUR:
        raise ValueError(f"range files come into force on the hour, not at {in_force}")
    spark, hour = range_lines.sparkSession, int(seconds // HOUR)
    number = max((n for h, n in _delivered(spark, folder, complete=False) if h == hour), default=-1) + 1
    range_pieces(load_ip_ranges(range_lines)).write.parquet(_path(folder, (hour, number)))


def _path(folder: str, delivery: Delivery) -> str:
    return f"{folder}/in_force={delivery[0]}/number={delivery[1]}"


def _delivered(spark: SparkSession, folder: str, complete: bool = True) -> list[Delivery]:
    """What has been delivered, in the order of hours and numbers."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(_path(folder, ("*", "*")) + ("/_SUCCESS" if complete else ""))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    parts = [dict(p.split("=", 1) for p in f.getPath().toString().split("/") if p.startswith(("in_force=", "number="))) for f in found]
    return sorted((int(p["in_force"]), int(p["number"])) for p in parts)


def ranges_in_force(spark: SparkSession, folder: str) -> dict[int, int]:
    """By hour from which it is in force, the number of the range file that counts."""
    return dict(_delivered(spark, folder))


def locate(counts: DataFrame, folder: str, in_force: dict[int, int], hours: tuple[int, int]) -> DataFrame:
    """`slice, day, status, location, num` of counts per `slice, hour, ip`, by the range file in force in each hour.

    All hours lie between the two in `hours`; only the files in force then are read.
    """
    spark = counts.sparkSession
    starts = sorted(in_force)
    needed = [h for h, after in zip(starts, [*starts[1:], None]) if h <= hours[1] and (after is None or after > hours[0])]
    if needed:
        files = [_path(folder, (h, in_force[h])) for h in needed]
        pieces = spark.read.schema(_PIECES).option("basePath", folder).parquet(*files)
        since = F.array_max(F.filter(F.array(*[F.lit(h).cast("long") for h in needed]), lambda h: h <= F.col("hour")))
    else:
        pieces, since = spark.createDataFrame([], _PIECES), F.lit(None).cast("long")
    keyed = counts.withColumn("in_force", since).withColumn("ip_num", C.fold_ipv4("ip"))
    located = join_range_pieces(keyed, bounded_broadcast(pieces), by=["in_force"])
    status = F.when(F.col("ip_num").isNull(), "no_ip").when(F.col("start_num").isNull(), "unmatched").otherwise("matched")
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return located.groupBy(SLICE, day.alias("day"), status.alias("status"), "location").agg(F.sum("num").alias("num"))


def start_located_lines(
    messages: DataFrame, ranges: str, work: str, trigger: dict | None = None, slice_hours: int = 1
) -> StreamingQuery:
    """Count lines by day and place, each by the range file in force when it arrived.

    `ranges` is the folder of `deliver_ranges`. A batch rewrites stretches of `slice_hours`; short ones suit a live
    topic, long ones a backfill. A range file for hours already counted takes effect with the next batch.
    """
    spark, out = messages.sparkSession, f"{work}/out"
    stored, used = CurrentTable(spark, f"{work}/counts"), CurrentTable(spark, f"{work}/ranges_used")

    def write(counts: DataFrame, slices: list[int], in_force: dict[int, int]) -> None:
        hours = min(slices) * slice_hours, (max(slices) + 1) * slice_hours - 1
        write_slices(locate(counts, ranges, in_force, hours), out, SLICE)

    def process(new: DataFrame, batch_id: int) -> None:
        in_force = ranges_in_force(spark, ranges)
        counts = (
            decode_messages(new).groupBy(time_slice("msg_ts", HOUR).alias("hour"), C.client_ip("line").alias("ip"))
            .agg(F.count(F.lit(1)).alias("num")).withColumn(SLICE, F.floor(F.col("hour") / slice_hours).cast("long")).persist()
        )
        try:
            slices = touched(counts)
            before = used.read(before=batch_id)
            known = {(r["in_force"], r["number"]) for r in before.collect()} if before is not None else set()
            changed = known ^ set(in_force.items())
            if changed:
                first = min(hour for hour, _ in changed)
                late = [s for s in stored.slices() if (s + 1) * slice_hours > first and s not in slices]
                rows = stored.read(late, before=batch_id)
                if rows is not None:
                    write(rows, late, in_force)
            if slices:
                stored.add(counts, batch_id, lambda total: write(total, slices, in_force))
            if changed and in_force:
                used.write(spark.createDataFrame([(0, h, n) for h, n in in_force.items()], f"{SLICE} long, in_force long, number long"), batch_id)
        finally:
            counts.unpersist()

    return start_arrivals(messages, MESSAGE_KEY, work, process, trigger)


def read_located_lines(spark: SparkSession, work: str) -> DataFrame:
    """`day, status, location, num`: lines per UTC day of arrival and place."""
    rows = read_table_or_none(spark, f"{work}/out")
    if rows is None:
        return spark.createDataFrame([], "day date, status string, location string, num long")
    return rows.groupBy("day", "status", "location").agg(F.sum("num").alias("num"))
