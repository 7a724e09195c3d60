"""Tables kept in slices are written in few files, however the rows are spread."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.streaming.current import SLICE, write_slices


def test_each_slice_is_one_file_however_many_tasks_hold_its_rows(spark, tmp_path):
    rows = spark.range(0, 600, 1, 20).withColumn(SLICE, F.col("id") % 3)
    write_slices(rows, str(tmp_path / "t"), SLICE)
    assert len(list((tmp_path / "t").glob(f"{SLICE}=*/*.parquet"))) == 3
    written = spark.read.parquet(str(tmp_path / "t"))
    assert sorted(map(tuple, written.select("id", SLICE).collect())) == [(i, i % 3) for i in range(600)]
