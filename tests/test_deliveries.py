"""Log files delivered in any order, again, changed, and after a stop. All lines are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from logweave.jobs import deliveries as D

DAY = "2026-11-0{} 10:00:00 GET /x 10.0.0.1 - {} \n"
SEARCH = "http://www.bitforum.example/search.php"


def _write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _table(df):
    rows = df.collect()
    assert len({r.line_id for r in rows}) == len(rows)
    return {(r.file_name, r.line_no): (r.line, r.line_id) for r in rows}


def test_files_are_numbered_and_changed_ones_replaced(spark, scratch_dir):
    folder, store = f"{scratch_dir}/in", f"{scratch_dir}/store"
    _write(folder, "web 1+2/a.log", b"#header\n\n two  blanks \r\nlast\r\n")
    _write(folder, "web2/a.log", b"no line feed at the end")
    first = _table(D.load_log_files(spark, folder, store))
    assert {k: v[0] for k, v in first.items()} == {
        ("web 1+2/a.log", 1): "#header", ("web 1+2/a.log", 2): "", ("web 1+2/a.log", 3): " two  blanks \r", ("web 1+2/a.log", 4): "last\r",
        ("web2/a.log", 1): "no line feed at the end",
    }
    assert _table(D.load_log_files(spark, folder, store)) == first
    _write(folder, "web 1+2/a.log", b"new\n")
    _write(folder, "web0/b.log", b"x\nx\n")
    later = _table(D.load_log_files(spark, folder, store))
    assert later[("web2/a.log", 1)] == first[("web2/a.log", 1)] and len(later) == 4
    assert later[("web 1+2/a.log", 1)][0] == "new"


def test_lines_of_a_file_read_in_many_splits(spark, scratch_dir):
    lines = [f"line {i} " + "x" * (i % 70) for i in range(5000)]
    _write(f"{scratch_dir}/in", "big.log", "".join(f"{x}\n" for x in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = _table(D.load_log_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/store"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [got["big.log", i + 1][0] for i in range(5000)] == lines and len(got) == 5000


def test_a_load_that_stopped_is_made_good(spark, scratch_dir, monkeypatch):
    folder, store = f"{scratch_dir}/in", f"{scratch_dir}/store"
    _write(folder, "b.log", b"b\n")
    with monkeypatch.context() as m:
        m.setattr(D, "write_slices", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
        with pytest.raises(RuntimeError, match="stopped"):
            D.load_log_files(spark, folder, store)
    _write(folder, "a.log", b"a\n")
    got = _table(D.load_log_files(spark, folder, store))
    assert {k: v[0] for k, v in got.items()} == {("a.log", 1): "a", ("b.log", 1): "b"}


def _lines(spark, files):
    return spark.createDataFrame([(name, line) for name, lines in files.items() for line in lines], "file_name string, line string")


def test_history_is_the_same_for_every_order_and_repetition(spark, scratch_dir):
    files = {"a": [DAY.format(1, SEARCH), DAY.format(1, "-"), "no time"], "b": [DAY.format(1, SEARCH), DAY.format(2, "-")], "c": [DAY.format(2, SEARCH)] * 2}
    runs = [["a", "b", "c"], ["c"], ["b", "a"], ["a"]]
    histories = []
    for k, order in enumerate((runs, runs[::-1])):
        for names in order:
            old = {n: files[n][:1] if n == "b" else files[n] for n in names}  # an earlier, shorter delivery of b
            D.add_to_history(_lines(spark, old), f"{scratch_dir}/{k}")
        D.add_to_history(_lines(spark, {"b": files["b"]}), f"{scratch_dir}/{k}")
        histories.append(Counter(tuple(r) for r in D.read_history(spark, f"{scratch_dir}/{k}").collect()))
    assert histories[0] == histories[1]
    once = D.usage_of_files(_lines(spark, files)).groupBy("day", "report", "label").sum("num")
    assert histories[0] == Counter(tuple(r) for r in once.collect()) and sum(r[3] for r in histories[0]) >= 7
