"""Article (forum thread page) reports beyond the plain top 50.

A line's article URL is the shortest text from ``site/thread`` to '.html'
after a whitespace character (see ``article_url``). All reports count lines
per key first and finish on the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions.patterns import DEFAULT_SITE
from logweave.operators.aggregate import count_by_key, top_k
from logweave.operators.lookup import DEFAULT_BROADCAST_ROWS, join_board_lookup, join_ip_range
from logweave.plans.visitors import with_event_day


def _with_url(lines: DataFrame, site: str) -> DataFrame:
    return lines.withColumn("url", C.article_url("line", site)).where(F.col("url").isNotNull())


def top_articles_daily(lines: DataFrame, site: str = DEFAULT_SITE, k: int = 50) -> DataFrame:
    """Per UTC day of the written time: the ``k`` most frequent URLs, ranked."""
    counts = count_by_key(_with_url(with_event_day(lines), site), ["url"], ["day"])
    best = top_k(counts, k, [F.desc("num"), F.asc("url")], ["day"], rank_col="rank", salt_cols=["url"])
    return best.select("day", F.col("rank").cast("int").alias("rank"), "url", "num")


def board_page_views_daily(
    lines: DataFrame, boards: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per UTC day of the written time: hits per known board (``day, num, id, name, rank``)."""
    from logweave.plans.reports import board_page_views

    report = board_page_views(boards, max_broadcast_rows)
    return report.run(with_event_day(lines), by=["day"]).select("day", "num", "id", "name", "rank")


def top_threads(lines: DataFrame, site: str = DEFAULT_SITE, k: int = 50) -> DataFrame:
    """The ``k`` most visited threads, all pages and URL variants together."""
    urls = _with_url(lines, site).withColumn("thread_id", C.thread_id("url", site))
    per_url = count_by_key(urls.where(F.col("thread_id").isNotNull()), ["thread_id", "url"])
    threads = per_url.groupBy("thread_id").agg(F.sum("num").alias("num"), F.count(F.lit(1)).alias("pages"))
    return top_k(threads, k, [F.desc("num"), F.asc("thread_id")]).select("thread_id", "num", "pages")


def article_unique_visitors(lines: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Every article URL with its lines and distinct non-NULL client IPs."""
    pairs = count_by_key(_with_url(lines, site).withColumn("ip", C.client_ip("line")), ["url", "ip"])
    return pairs.groupBy("url").agg(F.sum("num").alias("num"), F.count("ip").alias("visitors"))


def top_articles_by_location(
    lines: DataFrame,
    ranges: DataFrame,
    site: str = DEFAULT_SITE,
    k: int = 10,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """For each range location: the ``k`` most frequent article URLs, ranked."""
    keyed = _with_url(lines, site).withColumn("ip_num", C.fold_ipv4(C.client_ip("line")))
    pairs = count_by_key(keyed.where(F.col("ip_num").isNotNull()), ["url", "ip_num"])
    located = join_ip_range(pairs, ranges, "ip_num", max_broadcast_rows).where(F.col("location").isNotNull())
    per_location = located.groupBy("location", "url").agg(F.sum("num").alias("num"))
    best = top_k(per_location, k, [F.desc("num"), F.asc("url")], ["location"], rank_col="rank", salt_cols=["url"])
    return best.select("location", F.col("rank").cast("int").alias("rank"), "url", "num")


def board_traffic_by_location(
    lines: DataFrame,
    ranges: DataFrame,
    boards: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Hits per known board split by the visitor's range location (NULL if none)."""
    keyed = lines.select(C.board_id("line").alias("id"), C.fold_ipv4(C.client_ip("line")).alias("ip_num"))
    counts = count_by_key(keyed.where(F.col("id").isNotNull()), ["id", "ip_num"])
    known = join_board_lookup(counts, boards, "id", "inner", max_broadcast_rows)
    located = join_ip_range(known, ranges, "ip_num", max_broadcast_rows)
    return located.groupBy("id", "name", "location").agg(F.sum("num").alias("num"))
