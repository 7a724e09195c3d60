"""Tables that a stream keeps current, one slice at a time.

A slice is a stretch of time or of message offsets. A micro-batch reads the slices that it touches
and writes them anew, so its work depends on the slices' size and not on how long the stream
has been running. A slice's rows are written for the batch beside those of the batch before it:
if a batch is repeated after a stop, it starts again from what was there before its first try.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE, BATCH = "slice", "batch_id"


class CurrentTable:
    """Rows by `slice`, with the newest batch's version of each slice."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: dict[int, set[int]] = {}

    def _numbers(self, folder: str, name: str) -> list[int]:
        """The numbers N of the folders `name=N` in a folder, none if it doesn't exist."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        found = [f.getPath().getName() for f in self._files.listStatus(at)] if self._files.exists(at) else []
        return [int(f.removeprefix(f"{name}=")) for f in found if f.startswith(f"{name}=")]

    def _folder(self, part: int, batch: int | None = None) -> str:
        return f"{self.path}/{SLICE}={part}" + ("" if batch is None else f"/{BATCH}={batch}")

    def slices(self) -> list[int]:
        return sorted(self._numbers(self.path, SLICE))

    def newest(self) -> int:
        """The highest batch number of any slice, -1 if nothing has been written."""
        return max((b for part in self.slices() for b in self._numbers(self._folder(part), BATCH)), default=-1)

    def read(self, slices: Sequence[int] | None = None, before: int | None = None) -> DataFrame | None:
        """The newest rows of the given slices, or of all; with `before`, as they were before that batch."""
        folders = []
        for part in self.slices() if slices is None else slices:
            batches = [b for b in self._numbers(self._folder(part), BATCH) if before is None or b < before]
            if batches:
                folders.append(self._folder(part, max(batches)))
        return self.spark.read.option("basePath", self.path).parquet(*folders).drop(BATCH) if folders else None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the slices in `rows` (with the column `slice`) as of this batch.

        Versions that neither readers nor a repeated batch need any more are removed, if this
        object wrote them.
        """
        rows = rows.persist()
        try:
            write_slices(rows.withColumn(BATCH, F.lit(batch_id)), self.path, SLICE, BATCH)
            parts = touched(rows)
        finally:
            rows.unpersist()
        for part in parts:
            made = self._made.setdefault(part, set())
            last = max((b for b in made if b < batch_id), default=None)
            for old in [b for b in made if last is not None and b < last]:
                self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(self._folder(part, old)), True)
                made.remove(old)
            made.add(batch_id)

    def add(self, added: DataFrame, batch_id: int, publish: Callable[[DataFrame], None] = lambda rows: None) -> None:
        """Add up the column `num` of `added` and of what was stored before this batch, by all other columns.

        `publish` gets the new rows of all slices touched, before they are stored.
        """
        added = added.persist()
        total = added
        try:
            before = self.read(touched(added), before=batch_id)
            if before is not None:
                keys = [c for c in added.columns if c != "num"]
                total = added.unionByName(before).groupBy(*keys).agg(F.sum("num").alias("num")).persist()
            publish(total)
            self.write(total, batch_id)
        finally:
            total.unpersist()
            added.unpersist()


def write_slices(rows: DataFrame, path: str, *by: str) -> None:
    """Write the partitions found in `rows` and leave the others of the table as they are.

    Rows of a partition are brought together first, and large partitions are split again. Otherwise
    each task would write a file for every partition.
    """
    rows = rows.hint("rebalance", *[F.col(c) for c in by])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def touched(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(SLICE).distinct().collect()]


def time_slice(time: str, seconds: int):
    """Number of the stretch of `seconds` since 1970 in which a time lies."""
    return F.floor(F.col(time).cast("double") / seconds).cast("long")
