"""The log reports, each written once as a plan over a ``line`` column.

A report is three steps:

1. ``derive``: project the key columns it needs from each line (regex
   extraction, labels) and drop lines it skips;
2. count lines per key (partial aggregation before the shuffle);
3. ``finish``: turn the counts into the report (lookups, top-k, shares).

``run(lines)`` computes a report over a whole log. ``run(lines, by=[...])``
computes it independently for every value of ``by`` (such as an arrival
window), which is exactly what the streaming jobs need: they do step 2 as a
windowed streaming aggregation and step 3 per closed window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions.patterns import DEFAULT_SITE
from logweave.operators.aggregate import count_by_key, expand_counted_values, share_of_total, top_k
from logweave.operators.lookup import (
    DEFAULT_BROADCAST_ROWS,
    join_board_lookup,
    join_range_pieces,
    prepare_board_lookup,
    prepare_range_lookup,
)

KeyColumns = Callable[[], list[Column]]
Keep = Callable[[], Column] | None
Finish = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class CountReport:
    """A report defined as keys per line, a count per key, and a finishing step.

    ``key_columns`` builds the named key columns from ``line``; ``keep``
    (optional) selects the lines the report counts; ``explode`` marks a key
    that yields several rows per line (words).
    """

    name: str
    keys: tuple[str, ...]
    key_columns: KeyColumns
    finish: Finish
    columns: tuple[str, ...]
    keep: Keep = None
    explode: bool = False

    def derive(self, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        src = lines.where(self.keep()) if self.keep is not None else lines
        return src.select(*by, *self.key_columns())

    def counts(self, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return count_by_key(self.derive(lines, by), self.keys, by)

    def run(self, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return self.finish(self.counts(lines, by), by)


def _keys(*builders) -> KeyColumns:
    return lambda: [b() for b in builders]


def _select(*cols) -> Finish:
    def finish(counts: DataFrame, by: Sequence[str]) -> DataFrame:
        return counts.select(*by, *cols)

    return finish


def page_views_by_ip() -> CountReport:
    """Lines per client IP; lines without an address form the NULL group."""
    return CountReport(
        name="page_views_by_ip",
        keys=("ip",),
        key_columns=_keys(lambda: C.client_ip("line").alias("ip")),
        finish=_select("ip", "num"),
        columns=("ip", "num"),
    )


def direct_vs_referred() -> CountReport:
    """Lines with a URL followed by whitespace ('inDirect') and without ('direct')."""
    return CountReport(
        name="direct_vs_referred",
        keys=("type",),
        key_columns=_keys(lambda: C.referral_type("line").alias("type")),
        finish=_select("type", "num"),
        columns=("type", "num"),
    )


def search_usage(site: str = DEFAULT_SITE) -> CountReport:
    """Lines per search rule (blog search, forum search), first match wins."""
    return CountReport(
        name="search_usage",
        keys=("search",),
        key_columns=_keys(lambda: C.search_label("line", site).alias("search")),
        keep=lambda: C.search_label("line", site).isNotNull(),
        finish=_select("search", "num"),
        columns=("search", "num"),
    )


def navigation_usage(site: str = DEFAULT_SITE) -> CountReport:
    """Lines per navigation rule, one label per line by rule order."""
    return CountReport(
        name="navigation_usage",
        keys=("type",),
        key_columns=_keys(lambda: C.navigation_label("line", site).alias("type")),
        keep=lambda: C.navigation_label("line", site).isNotNull(),
        finish=_select("type", "num"),
        columns=("type", "num"),
    )


def top_articles(site: str = DEFAULT_SITE, k: int = 50) -> CountReport:
    """The ``k`` most frequent on-site thread URLs; ties to the smaller URL."""
    def finish(counts: DataFrame, by: Sequence[str]) -> DataFrame:
        best = top_k(counts, k, [F.desc("num"), F.asc("url")], by, salt_cols=["url"])
        return best.select(*by, "num", "url")

    return CountReport(
        name="top_articles",
        keys=("url",),
        key_columns=_keys(lambda: C.article_url("line", site).alias("url")),
        keep=lambda: C.article_url("line", site).isNotNull(),
        finish=finish,
        columns=("num", "url"),
    )


def suspicious_ips(k: int = 10) -> CountReport:
    """The ``k`` busiest client IPs (NULL may rank); zero-length lines skipped."""

    def finish(counts: DataFrame, by: Sequence[str]) -> DataFrame:
        best = top_k(counts, k, [F.desc("num"), F.asc_nulls_last("ip")], by, salt_cols=["ip"])
        return best.select(*by, "num", "ip")

    return CountReport(
        name="suspicious_ips",
        keys=("ip",),
        key_columns=_keys(lambda: C.client_ip("line").alias("ip")),
        keep=lambda: F.col("line") != "",
        finish=finish,
        columns=("num", "ip"),
    )


def board_page_views(boards: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> CountReport:
    """Hits per known board from ``fid=``; unknown ids dropped; fewest first."""
    lookup = prepare_board_lookup(boards, max_broadcast_rows)

    def finish(counts: DataFrame, by: Sequence[str]) -> DataFrame:
        joined = join_board_lookup(counts, lookup, "id", "inner", prepared=True)
        out = joined.select(*by, "num", "id", "name", "rank")
        return out if by else out.orderBy("num", "id")

    return CountReport(
        name="board_page_views",
        keys=("id",),
        key_columns=_keys(lambda: C.board_id("line").alias("id")),
        keep=lambda: C.board_id("line").isNotNull(),
        finish=finish,
        columns=("num", "id", "name", "rank"),
    )


def geo_traffic_share(ranges: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> CountReport:
    """Share of lines per IP range, plus 'unmatched' and 'no_ip' groups.

    Lines are counted per address first, so each distinct address is turned into
    a number and looked up once, however many lines it has.
    """
    pieces = prepare_range_lookup(ranges, max_broadcast_rows)

    def finish(counts: DataFrame, by: Sequence[str]) -> DataFrame:
        located = join_range_pieces(counts.withColumn("ip_num", C.fold_ipv4("ip")), pieces, "ip_num")
        status = (
            F.when(F.col("ip_num").isNull(), F.lit("no_ip"))
            .when(F.col("start_num").isNull(), F.lit("unmatched"))
            .otherwise(F.lit("matched"))
        )
        grouped = located.groupBy(*by, status.alias("status"), "start_num", "end_num", "location").agg(
            F.sum("num").alias("num")
        )
        return share_of_total(grouped, "num", by).select(
            *by, "status", "start_num", "end_num", "location", "num", "rate"
        )

    return CountReport(
        name="geo_traffic_share",
        keys=("ip",),
        key_columns=_keys(lambda: C.client_ip("line").alias("ip")),
        finish=finish,
        columns=("status", "start_num", "end_num", "location", "num", "rate"),
    )


def geo_share_by_location(ranges: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> CountReport:
    """Share of lines per location name (all ranges of a place together),
    plus 'unmatched' and 'no_ip' groups with a NULL location."""
    pieces = prepare_range_lookup(ranges, max_broadcast_rows)

    def finish(counts: DataFrame, by: Sequence[str]) -> DataFrame:
        located = join_range_pieces(counts.withColumn("ip_num", C.fold_ipv4("ip")), pieces, "ip_num")
        status = (
            F.when(F.col("ip_num").isNull(), F.lit("no_ip"))
            .when(F.col("start_num").isNull(), F.lit("unmatched"))
            .otherwise(F.lit("matched"))
        )
        grouped = located.groupBy(*by, status.alias("status"), "location").agg(F.sum("num").alias("num"))
        return share_of_total(grouped, "num", by).select(*by, "status", "location", "num", "rate")

    return CountReport(
        name="geo_share_by_location",
        keys=("ip",),
        key_columns=_keys(lambda: C.client_ip("line").alias("ip")),
        finish=finish,
        columns=("status", "location", "num", "rate"),
    )


def unique_visitors_by() -> CountReport:
    """Per group: ``views`` (lines) and ``visitors`` (distinct non-NULL IPs)."""

    def finish(counts: DataFrame, by: Sequence[str]) -> DataFrame:
        return counts.groupBy(*by).agg(
            F.sum("num").alias("views"), F.count("ip").alias("visitors")
        )

    return CountReport(
        name="unique_visitors",
        keys=("ip",),
        key_columns=_keys(lambda: C.client_ip("line").alias("ip")),
        finish=finish,
        columns=("views", "visitors"),
    )


def urls_by_visitor() -> CountReport:
    """Per client IP, the first URL of each of its lines (duplicates and NULLs kept)."""

    def finish(counts: DataFrame, by: Sequence[str]) -> DataFrame:
        return expand_counted_values(counts, [*by, "ip"], "url", "urls")

    return CountReport(
        name="urls_by_visitor",
        keys=("ip", "url"),
        key_columns=_keys(lambda: C.client_ip("line").alias("ip"), lambda: C.first_url("line").alias("url")),
        finish=finish,
        columns=("ip", "urls"),
    )


def word_count() -> CountReport:
    """Occurrences of each space-separated word, case and punctuation kept."""
    return CountReport(
        name="word_count",
        keys=("word",),
        key_columns=_keys(lambda: F.explode(C.split_words("line")).alias("word")),
        explode=True,
        finish=_select("word", "num"),
        columns=("word", "num"),
    )
