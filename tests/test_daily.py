"""The site's reports by day: like each report over that day's lines, and each day replaced on its own."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.jobs import batch as B
from logweave.jobs import daily as D

#: Made up for the test; the last line has no readable time.
LOG = [
    "2026-11-02 10:00:00 GET / 10.0.0.1 x http://www.bitforum.example/thread-1-1-1.html www.bitforum.example 200 1 1 1",
    "2026-11-02 10:00:01 GET / 10.0.0.1 x - www.bitforum.example 200 1 1 1",
    "2026-11-03 00:00:00 GET / 10.0.0.2 x http://www.bitforum.example/thread-1-1-1.html www.bitforum.example 200 1 1 1",
    "#Fields: 10.0.0.3",
]


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_day_is_like_a_report_over_its_lines(spark, sf0001, scratch_dir):
    found = D.daily_site_reports(spark, sf0001, scratch_dir)
    lines = B.log_lines(spark, sf0001)
    days = {r[0] for r in lines.select(C.utc_date(C.line_event_time("line"))).distinct().collect()} - {None}
    assert found.count() == 8 * len(days) and {r["day"] for r in found.collect()} == days
    day = min(days)
    own = lines.where(C.utc_date(C.line_event_time("line")) == F.lit(day))
    for name, report in D.site_reports(B.ranges_of(spark, sf0001), B.boards_of(spark, sf0001)).items():
        want = report.run(own)
        assert _tuples(spark.read.parquet(f"{scratch_dir}/{name}").where(F.col("day") == F.lit(day)).select(*report.columns).fillna("-")) == _tuples(want.select(*report.columns).fillna("-"))
        row = found.where((F.col("day") == F.lit(day)) & (F.col("report") == name)).first()
        assert (row["rows_written"], row["num_total"]) == (want.count(), want.agg(F.coalesce(F.sum("num"), F.lit(0))).first()[0])


def test_program_replaces_only_the_days_it_builds(spark, scratch_dir):
    places = {name: os.path.join(scratch_dir, name) for name in ("log", "ranges", "boards", "out")}

    def run(log, *days):
        for name, text in (("log", "\n".join(log)), ("ranges", "10.0.0.0\t10.0.0.255\tHere"), ("boards", '{"fid": "1", "name": "a"}')):
            with open(places[name], "w") as f:
                f.write(text)
        D.main([*(x for name, place in places.items() for x in (f"--{name}", place)), *days])
        spark.catalog.clearCache()
        read = lambda name, *columns: _tuples(spark.read.parquet(f"{places['out']}/{name}").select(F.col("day").cast("string"), *columns))
        return read("page_views_by_ip", "ip", "num"), read("top_articles", "num")

    articles = [("2026-11-02", 1), ("2026-11-03", 1)]
    assert run(LOG) == ([("2026-11-02", "10.0.0.1", 2), ("2026-11-03", "10.0.0.2", 1)], articles)
    # the first day has lost its article, the second one isn't wanted
    assert run(LOG[1:2], "--first", "2026-11-02", "--last", "2026-11-02") == ([("2026-11-02", "10.0.0.1", 1), ("2026-11-03", "10.0.0.2", 1)], articles[1:])
    # a wanted day without any lines
    assert run(LOG[:2], "--first", "2026-11-03") == ([("2026-11-02", "10.0.0.1", 1)], [])
    assert dt.date(2026, 11, 2) not in {r[0] for r in spark.read.parquet(f"{places['out']}/top_articles").select("day").collect()}
