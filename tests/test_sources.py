"""Raw-file sources give the same tables as the landed line tables."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from logweave.sinks.writer import write_report
from logweave.sources.boards import load_boards, scan_board_file
from logweave.sources.ip_ranges import load_ip_ranges, scan_ip_range_file
from logweave.sources.logs import scan_log_text


def _as_text_file(spark, table_path, target):
    lines = spark.read.parquet(table_path).orderBy("line_no").select("line")
    lines.coalesce(1).write.text(target)
    return target


def test_range_file_round_trip(spark, odd, scratch_dir):
    path = _as_text_file(spark, os.path.join(odd, "ip_range_lines.parquet"), os.path.join(scratch_dir, "ranges"))
    from_file = load_ip_ranges(scan_ip_range_file(spark, path)).select("start_num", "end_num", "location")
    from_table = load_ip_ranges(spark.read.parquet(os.path.join(odd, "ip_range_lines.parquet")))
    want = Counter(map(tuple, from_table.select("start_num", "end_num", "location").collect()))
    assert Counter(map(tuple, from_file.collect())) == want and want


def test_board_file_round_trip(spark, odd, scratch_dir):
    path = _as_text_file(spark, os.path.join(odd, "board_json_lines.parquet"), os.path.join(scratch_dir, "boards"))
    from_file = load_boards(scan_board_file(spark, path)).select("id", "name", "rank")
    from_table = load_boards(spark.read.parquet(os.path.join(odd, "board_json_lines.parquet")))
    want = Counter(map(tuple, from_table.select("id", "name", "rank").collect()))
    assert Counter(map(tuple, from_file.collect())) == want and want


def test_log_text_keeps_every_line(spark, odd, scratch_dir):
    table = spark.read.parquet(os.path.join(odd, "weblog_lines.parquet"))
    path = os.path.join(scratch_dir, "logs")
    table.select("line").write.text(path)
    got = scan_log_text(spark, path)
    assert Counter(r["line"] for r in got.collect()) == Counter(r["line"] for r in table.select("line").collect())
    assert got.where(F.col("file_name").isNull()).count() == 0


def test_report_writer_round_trips_json_and_parquet(spark, scratch_dir):
    rows = [("10.0.0.1", 3), (None, 2), ("2001:db8::1", 1)]
    df = spark.createDataFrame(rows, "ip string, num bigint")
    for fmt in ("parquet", "json"):
        target = os.path.join(scratch_dir, fmt)
        write_report(df, target, fmt)
        write_report(df, target, fmt)
        back = spark.read.schema("ip string, num bigint").format(fmt).load(target)
        assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_board_lines_as_written(spark):
    """Lines made up for the test: numbers keep their digits, and only whole objects count."""
    lines = {
        1: '{"id":"1","name":"a, 5, \\"b","rank":1.50}', 2: '{"id":2,"rank":1e2}', 3: '{"id":"3"} junk', 4: '{"id":"4"}{"id":"5"}',
        5: '\t{"id":"6","rank":-7,"more":[1,{"id":9}]}', 6: '{"id":"7"}, {"id":"8"}', 7: '{"id":"9","na', 8: "[1]", 9: '{"id":null}', 10: None, 11: '{1:2,"id":"x"}',
    }
    got = load_boards(spark.createDataFrame(list(lines.items()), "line_no long, line string")).collect()
    assert sorted((r["id"], r["name"], r["rank"]) for r in got) == [("1", 'a, 5, "b', "1.50"), ("2", None, "1e2"), ("6", None, "-7")]
