"""All eight site reports by day, as a program for a scheduler.

    python -m logweave.jobs.daily --log /logs --ranges ips.txt --boards boards.json --out /reports --first 2026-11-02 --last 2026-11-03

Each report is a table below the output folder, with a folder for each `day`. A run replaces the
days that it builds and leaves the others alone.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions.patterns import DEFAULT_SITE
from logweave.jobs.batch import output_dir
from logweave.plans import reports as R
from logweave.plans.reports import CountReport
from logweave.session import build_session, materialize
from logweave.sinks.writer import run_together
from logweave.sources.boards import load_boards, scan_board_file
from logweave.sources.ip_ranges import load_ip_ranges, scan_ip_range_file
from logweave.sources.logs import log_lines, read_table, scan_log_text
from logweave.streaming.arrivals import read_table_or_none
from logweave.streaming.current import write_slices
from logweave.streaming.windowed import report_slice, window_key_counts


def site_reports(ranges: DataFrame, boards: DataFrame, site: str = DEFAULT_SITE) -> dict[str, CountReport]:
    """The eight reports of the site by name."""
    return {
        "page_views_by_ip": R.page_views_by_ip(),
        "geo_traffic_share": R.geo_traffic_share(ranges),
        "top_articles": R.top_articles(site),
        "board_page_views": R.board_page_views(boards),
        "search_usage": R.search_usage(site),
        "navigation_usage": R.navigation_usage(site),
        "direct_vs_referred": R.direct_vs_referred(),
        "suspicious_ips": R.suspicious_ips(),
    }


def _replace_days(rows: DataFrame, path: str, built: set[dt.date] | None, first: dt.date | None, last: dt.date | None) -> None:
    """Write the days in `rows`; days that were to be built and have no rows any more become empty."""
    spark, rows = rows.sparkSession, rows.persist()
    try:
        write_slices(rows, path, "day")
        written = {r["day"] for r in rows.select("day").distinct().collect()}
    finally:
        rows.unpersist()
    table = read_table_or_none(spark, path)
    there = set() if table is None else {r["day"] for r in table.select("day").distinct().collect()}
    for day in there - written:
        wanted = day in built if first is None and last is None else (first or day) <= day <= (last or day)
        if wanted:
            spark.createDataFrame([], rows.drop("day").schema).write.mode("overwrite").parquet(f"{path}/day={day}")


def build_days(
    lines: DataFrame, range_lines: DataFrame, board_lines: DataFrame, out: str, site: str = DEFAULT_SITE,
    first: dt.date | None = None, last: dt.date | None = None,
) -> DataFrame:
    """Build the reports of the days from `first` to `last`, by default of every day with lines.

    A line belongs to the UTC day written at its start; lines without one are left out. The log is
    read once: the keys of all reports are counted together. Returns `day, report, rows_written,
    num_total` for each day with lines.
    """
    spark, day = lines.sparkSession, C.utc_date("event_time")
    timed = lines.select("line", C.line_event_time("line").alias("event_time")).where("event_time is not null")
    if first:
        timed = timed.where(day >= F.lit(first))
    if last:
        timed = timed.where(day <= F.lit(last))
    reports = site_reports(materialize(load_ip_ranges(range_lines), "ip_ranges"), materialize(load_boards(board_lines), "boards"), site)
    counts = materialize(window_key_counts(timed, reports, "event_time", "1 day"), "daily_counts")
    days = counts.select(C.utc_date("window.start").alias("day")).distinct()
    built = {r["day"] for r in days.collect()}

    def write(name: str, report: CountReport) -> None:
        rows = report.finish(report_slice(counts, name, report), ["window_start"])
        _replace_days(rows.select(C.utc_date("window_start").alias("day"), *report.columns), f"{out}/{name}", built, first, last)

    run_together([lambda n=name, r=report: write(n, r) for name, report in reports.items()])
    found = spark.createDataFrame([], "day date, report string, rows_written long, num_total long")
    for name in reports:
        table = read_table_or_none(spark, f"{out}/{name}")
        if table is not None:
            found = found.unionByName(table.groupBy("day").agg(F.count("*").alias("rows_written"), F.sum("num").alias("num_total")).withColumn("report", F.lit(name)))
    wanted = days.select("day", F.explode(F.array(*[F.lit(name) for name in reports])).alias("report"))
    return wanted.join(found, ["day", "report"], "left").fillna(0, ["rows_written", "num_total"])


def daily_site_reports(spark: SparkSession, data_dir: str, out: str | None = None, **wanted) -> DataFrame:
    """`build_days` over the log and lookup tables of a data folder."""
    tables = (log_lines(spark, data_dir), read_table(spark, data_dir, "ip_range_lines"), read_table(spark, data_dir, "board_json_lines"))
    return build_days(*tables, out or output_dir(spark, "daily_site_reports", data_dir), **wanted)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logweave.jobs.daily", description="Build the site's reports by day.")
    parser.add_argument("--log", required=True, nargs="+", help="log files or folders of them")
    parser.add_argument("--ranges", required=True, help="tab-separated file of address ranges")
    parser.add_argument("--boards", required=True, help="board list, one JSON object a line")
    parser.add_argument("--out", required=True, help="folder of the report tables")
    parser.add_argument("--site", default=DEFAULT_SITE, help="what the site's addresses start with")
    parser.add_argument("--first", type=dt.date.fromisoformat, help="first day to build, as in 2026-11-02")
    parser.add_argument("--last", type=dt.date.fromisoformat, help="last day to build")
    parser.add_argument("--work", help="shared folder for intermediate tables, if spark.checkpoint.dir isn't set")
    given = parser.parse_args(arguments)
    spark = build_session(app_name="daily site reports")
    if given.work and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(given.work)
    lookups = scan_ip_range_file(spark, given.ranges), scan_board_file(spark, given.boards)
    build_days(scan_log_text(spark, given.log), *lookups, given.out, given.site, given.first, given.last).orderBy("day", "report").show(1000, truncate=False)


if __name__ == "__main__":
    main()
