"""Data-quality and referrer reports, and the per-line enrichment table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.session import materialize
from logweave.functions.patterns import DEFAULT_SITE
from logweave.operators.aggregate import count_by_key, share_of_total, top_k
from logweave.operators.lookup import DEFAULT_BROADCAST_ROWS, bounded_broadcast

ENRICHED_COLUMNS = ["line_id", "ip", "ip_num", "url", "article", "board_id", "search", "nav", "referral"]


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    """Lines (not empty, not '#') written at least twice in the same file."""
    content = lines.where((F.col("line") != "") & ~F.col("line").startswith("#"))
    return (
        content.groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2)
    )


def unknown_board_ids(
    lines: DataFrame, boards: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Board ids referenced in the log that no kept board has, with their hits."""
    ids = lines.select(C.board_id("line").alias("id")).where(F.col("id").isNotNull())
    counts = count_by_key(ids, ["id"])
    known = bounded_broadcast(boards.select("id"), max_broadcast_rows)
    return counts.join(known, "id", "left_anti").select("id", "num")


def referrer_hosts(lines: DataFrame) -> DataFrame:
    """Share of URL-bearing lines per (lower-cased) host of the line's first URL."""
    urls = lines.select(C.first_url("line").alias("url")).where(F.col("url").isNotNull())
    counts = count_by_key(urls.select(C.url_host("url").alias("host")), ["host"])
    return share_of_total(counts).select("host", "num", "rate")


def enrich_log_lines(lines: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Every value the reports derive from a line, computed in one pass."""
    ip = C.client_ip("line")
    return lines.select(
        "line_id",
        ip.alias("ip"),
        C.fold_ipv4(ip).alias("ip_num"),
        C.first_url("line").alias("url"),
        C.article_url("line", site).alias("article"),
        C.board_id("line").alias("board_id"),
        C.search_label("line", site).alias("search"),
        C.navigation_label("line", site).alias("nav"),
        C.referral_type("line").alias("referral"),
    )


def approx_top_articles(
    lines: DataFrame, site: str = DEFAULT_SITE, k: int = 50, max_items_tracked: int = 10_000
) -> DataFrame:
    """Estimated ``k`` most frequent article URLs in one bounded-memory pass.

    Each task keeps a frequent-items sketch of at most ``max_items_tracked``
    entries and the sketches are merged; counts are within about
    3.5 / max_items_tracked of the number of URL lines.
    """
    urls = lines.select(C.article_url("line", site).alias("url")).where(F.col("url").isNotNull())
    sketch = urls.agg(F.expr(f"approx_top_k(url, {int(k)}, {int(max_items_tracked)})").alias("top"))
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.count").cast("bigint").alias("num"), F.col("t.item").alias("url")
    )
    return top_k(items, k, [F.desc("num"), F.asc("url")])


def broken_links(parsed: DataFrame) -> DataFrame:
    """``page, linked_from, hits, last_hit``: missing pages and the referrers that lead to them.

    A page is missing if its last line has status 404. Lines are counted per page and referrer
    first; a page's newest line is found among these counts.
    """
    failed = F.col("status") == 404
    newest = F.max(F.struct("event_time", "line_id", "status"))
    links = materialize(
        parsed.where(F.col("uri_stem").isNotNull()).groupBy(F.col("uri_stem").alias("page"), F.col("referrer").alias("linked_from")).agg(
            F.count_if(failed).alias("hits"), F.max(F.when(failed, F.col("event_time"))).alias("last_hit"), newest.alias("newest")
        ),
        "links",
    )
    missing = links.groupBy("page").agg(F.max("newest").alias("newest")).where("newest.status = 404").select("page")
    return links.where("hits > 0").join(missing, "page", "left_semi").select("page", "linked_from", "hits", "last_hit")
