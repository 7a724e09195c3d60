"""Batch jobs over a data folder of tables stored as ``<name>.parquet``.

Each function takes ``(spark, data_dir)`` and returns the report DataFrame
without collecting it. The tables are:

* ``weblog_lines``: access-log lines (``line_id, file_name, line_no, line``);
* ``ip_range_lines`` / ``board_json_lines``: raw lookup files, one row per line;
* ``socket_lines``: the typed-word feed (``line_id, arrived_at, line``).

Jobs that materialise tables (loaders, parsed and enriched logs, the
combined report run) write under the session's checkpoint folder, at a path
fixed per data folder, and overwrite it on a rerun.
"""

from __future__ import annotations

import hashlib
import os
import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.patterns import DEFAULT_SITE
from logweave.jobs.deliveries import add_to_history, read_history
from logweave.plans import articles as A
from logweave.plans import combined as CB
from logweave.plans import geo as G
from logweave.plans import parsed as PZ
from logweave.plans import quality as Q
from logweave.plans import reports as R
from logweave.plans import threads as T
from logweave.plans import visitors as V
from logweave.plans import visits as VS
from logweave.plans.attacks import attack_periods as find_attacks
from logweave.plans.board_tree import roll_up
from logweave.plans.related import related_threads as find_related_threads
from logweave.plans.searches import search_terms as count_search_terms
from logweave.session import checkpoint_root, materialize, new_work_dir
from logweave.sinks.writer import write_report, write_reports_together
from logweave.sources.boards import board_rejects, load_board_parents, load_boards
from logweave.sources.ip_ranges import classify_range_lines, ip_range_rejects, load_ip_ranges, RANGE_COLUMNS
from logweave.sources.logs import log_lines, read_table


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Fixed output folder of ``job`` for ``data_dir`` under the checkpoint root."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/logweave/{job}/{tag}"


def ranges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ranges, materialised once per job (checkpointed) before use."""
    return materialize(load_ip_ranges(read_table(spark, data_dir, "ip_range_lines")), "ip_ranges")


def boards_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated boards, materialised once per job (checkpointed) before use."""
    return materialize(load_boards(read_table(spark, data_dir, "board_json_lines")), "boards")


def lookups_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ranges and boards, validated and written at the same time (independent jobs)."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        ranges = pool.submit(ranges_of, spark, data_dir)
        boards = pool.submit(boards_of, spark, data_dir)
        return ranges.result(), boards.result()


def parsed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return PZ.parse_log_fields(log_lines(spark, data_dir))


def front_log_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed log of the front servers, whose clients were partly reviewed."""
    return PZ.parse_log_fields(read_table(spark, data_dir, "front_log_lines"))


# --- the eight reports and the two scratch computations -------------------------


def page_views_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.page_views_by_ip().run(log_lines(spark, data_dir))


def geo_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.geo_traffic_share(ranges_of(spark, data_dir)).run(log_lines(spark, data_dir))


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_articles().run(log_lines(spark, data_dir))


def board_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.board_page_views(boards_of(spark, data_dir)).run(log_lines(spark, data_dir))


def search_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.search_usage().run(log_lines(spark, data_dir))


def navigation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.navigation_usage().run(log_lines(spark, data_dir))


def direct_vs_referred(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.direct_vs_referred().run(log_lines(spark, data_dir))


def suspicious_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.suspicious_ips().run(log_lines(spark, data_dir))


def urls_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.urls_by_visitor().run(log_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.word_count().run(read_table(spark, data_dir, "socket_lines"))


# --- loaders -------------------------------------------------------------------


def load_ip_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the range file; write the range table and the quarantine."""
    out = output_dir(spark, "ip_ranges", data_dir)
    classified = classify_range_lines(read_table(spark, data_dir, "ip_range_lines")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    write_report(classified.where(F.col("reason").isNull()).select(*RANGE_COLUMNS), f"{out}/ranges")
    write_report(classified.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"), f"{out}/rejects")
    classified.unpersist()
    return spark.read.parquet(f"{out}/ranges")


def ip_range_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ip_range_rejects(read_table(spark, data_dir, "ip_range_lines"))


def load_boards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the board list; write the board table and the quarantine."""
    out = output_dir(spark, "boards", data_dir)
    lines = read_table(spark, data_dir, "board_json_lines")
    write_report(load_boards(lines), f"{out}/boards")
    write_report(board_rejects(lines), f"{out}/rejects")
    return spark.read.parquet(f"{out}/boards")


# --- parsed-log reports --------------------------------------------------------


def parse_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed data lines and return them."""
    out = output_dir(spark, "parsed_log", data_dir)
    write_report(parsed_of(spark, data_dir), out)
    return spark.read.parquet(out)


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return PZ.log_file_quality(log_lines(spark, data_dir))


def bandwidth_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return PZ.bandwidth_by_ip(parsed_of(spark, data_dir))


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return PZ.traffic_by_hour(parsed_of(spark, data_dir))


def approx_time_taken_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PZ.approx_time_taken_quantiles(parsed_of(spark, data_dir))


def thread_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = log_lines(spark, data_dir).where(T.may_link_threads())
    return T.thread_link_rank(PZ.parse_log_fields(lines))


def crawler_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    from logweave.plans import behaviour

    return behaviour.crawler_scores(front_log_of(spark, data_dir), read_table(spark, data_dir, "address_reviews"))


def visitor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from logweave.plans import behaviour

    return behaviour.visitor_clusters(front_log_of(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from logweave.plans import behaviour

    return behaviour.hourly_traffic_forecast(behaviour.hourly_views(parsed_of(spark, data_dir)))


# --- visitors ------------------------------------------------------------------


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.unique_visitors(log_lines(spark, data_dir))


def approx_unique_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.approx_unique_visitors_daily(log_lines(spark, data_dir))


def first_seen_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.first_seen_visitors_daily(log_lines(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return VS.visitor_retention(log_lines(spark, data_dir))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return VS.entry_exit_pages(parsed_of(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_search_terms(parsed_of(spark, data_dir))


def pseudonymised_log(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Write a copy of the parsed log without client addresses and return it.

    Copies made with the same secret ``key`` name a visitor alike. Without one, a random key is
    made and forgotten, so that no other copy can be linked to this one.
    """
    out = output_dir(spark, "pseudonymised_log", data_dir)
    write_report(VS.pseudonymise(parsed_of(spark, data_dir), key or secrets.token_bytes(32)), out)
    return spark.read.parquet(out)


# --- articles ------------------------------------------------------------------


def top_articles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_articles_daily(log_lines(spark, data_dir))


def top_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_threads(log_lines(spark, data_dir))


def article_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.article_unique_visitors(log_lines(spark, data_dir))


def top_articles_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_articles_by_location(log_lines(spark, data_dir), ranges_of(spark, data_dir))


def board_traffic_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    ranges, boards = lookups_of(spark, data_dir)
    return A.board_traffic_by_location(log_lines(spark, data_dir), ranges, boards)


def board_tree_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of each board, and of it and all boards below it."""
    own = R.board_page_views(boards_of(spark, data_dir)).run(log_lines(spark, data_dir)).select("id", F.col("num").alias("own"))
    boards = materialize(load_board_parents(read_table(spark, data_dir, "board_json_lines")), "board_parents")
    return roll_up(boards.join(own, "id", "left").fillna(0, ["own"])).select("id", "name", "parent", "own", "total")


def related_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each thread, the ten threads that the same visitors read most."""
    return find_related_threads(front_log_of(spark, data_dir))


def attack_periods(spark: SparkSession, data_dir: str, lines: int = 10, seconds: int = 600) -> DataFrame:
    """When single addresses of the front servers' log sent `lines` lines within `seconds`."""
    return find_attacks(front_log_of(spark, data_dir), lines, seconds)


def search_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, visits to the front servers that search, and whether they find a thread."""
    return VS.search_success(front_log_of(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.broken_links(parsed_of(spark, data_dir))


def report_history(spark: SparkSession, data_dir: str, store: str | None = None, site: str = DEFAULT_SITE) -> DataFrame:
    """Search, navigation and referral usage by day, with the files of the log table added to `store`."""
    store = store or new_work_dir(spark, "report_history")
    add_to_history(read_table(spark, data_dir, "weblog_lines"), store, site)
    return read_history(spark, store)


def board_page_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.board_page_views_daily(log_lines(spark, data_dir), boards_of(spark, data_dir))


def approx_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_top_articles(log_lines(spark, data_dir))


# --- locations -----------------------------------------------------------------


def geo_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geo_share_by_location(log_lines(spark, data_dir), ranges_of(spark, data_dir))


def client_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.client_ip_locations(log_lines(spark, data_dir), ranges_of(spark, data_dir))


def coalesce_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.coalesce_ip_ranges(ranges_of(spark, data_dir))


# --- quality and enrichment ----------------------------------------------------


def repeated_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.repeated_log_lines(log_lines(spark, data_dir))


def unknown_board_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unknown_board_ids(log_lines(spark, data_dir), boards_of(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.referrer_hosts(log_lines(spark, data_dir))


def enrich_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-line enrichment table and return it."""
    out = output_dir(spark, "enriched_log", data_dir)
    write_report(Q.enrich_log_lines(log_lines(spark, data_dir)), out)
    return spark.read.parquet(out)


# --- combined runs -------------------------------------------------------------


def run_file_reports(
    spark: SparkSession,
    lines: DataFrame,
    range_lines: DataFrame,
    board_lines: DataFrame,
    out_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the five file reports, each to ``out_dir/<report>``; return a summary.

    The log is scanned once: all report keys are counted together and the
    small count table is checkpointed before the reports finish from it.
    Each report overwrites its output, so a rerun replaces rather than appends.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        ranges_job = pool.submit(materialize, load_ip_ranges(range_lines), "ip_ranges")
        boards_job = pool.submit(materialize, load_boards(board_lines), "boards")
        ranges, boards = ranges_job.result(), boards_job.result()
    counts = materialize(CB.report_counts(lines), "report_counts")
    reports = CB.finish_reports(counts, ranges, boards)
    write_reports_together([(report, f"{out_dir}/{name}") for name, report in reports.items()], fmt)
    summaries = []
    for name in reports:
        path = f"{out_dir}/{name}"
        written = spark.read.format(fmt).load(path)
        summaries.append(
            written.agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("rows_written"),
                F.coalesce(F.sum("num"), F.lit(0)).cast("bigint").alias("num_total"),
            )
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def batch_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five file reports over the log and lookup files of ``data_dir``."""
    return run_file_reports(
        spark,
        log_lines(spark, data_dir),
        read_table(spark, data_dir, "ip_range_lines"),
        read_table(spark, data_dir, "board_json_lines"),
        output_dir(spark, "batch_log_reports", data_dir),
    )


def legacy_report_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight reports in the old two-text-column collection form.

    Reports 2-6 come from the access-log files; reports 1, 7 and 8 from the
    log topic's captured messages, as the old streaming job produced them.
    """
    from logweave.sources.messages import topic_lines_batch

    topic = topic_lines_batch(spark, f"{data_dir.rstrip('/')}/log_messages.parquet")
    # The five file reports come from one scan of the log (grouping sets).
    counts = CB.report_counts(log_lines(spark, data_dir))
    reports = CB.finish_reports(counts, *lookups_of(spark, data_dir))
    reports.update(
        {
            "page_views_by_ip": R.page_views_by_ip().run(topic),
            "direct_vs_referred": R.direct_vs_referred().run(topic),
            "suspicious_ips": R.suspicious_ips().run(topic),
        }
    )
    return CB.legacy_strings(reports)
