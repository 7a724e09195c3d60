"""All file reports from one scan of the log.

The five file reports (geo share, top articles, board hits, search and
navigation usage) each count lines per one derived key. Instead of scanning
the log five times, ``report_counts`` derives all keys in one projection and
counts them with grouping sets: one scan, one shuffle of partial counts,
one small table of (key kind, key, count). Each report then finishes from its
slice of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.functions.patterns import DEFAULT_SITE
from logweave.operators.lookup import DEFAULT_BROADCAST_ROWS
from logweave.plans import reports as R
from logweave.sinks.writer import float_text, row_text, tuple_text

# Key column of each report, in the order of the grouping sets.
REPORT_KEYS = {
    "geo_traffic_share": "ip",
    "top_articles": "url",
    "board_page_views": "id",
    "search_usage": "search",
    "navigation_usage": "type",
}
_SKIPS_NULL = {"url", "id", "search", "type"}


def report_keys(lines: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """One row per line with the key of every file report."""
    return lines.select(
        C.client_ip("line").alias("ip"),
        C.article_url("line", site).alias("url"),
        C.board_id("line").alias("id"),
        C.search_label("line", site).alias("search"),
        C.navigation_label("line", site).alias("type"),
    )


def report_counts(lines: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """``key_kind, ip, url, id, search, type, num`` for all reports at once."""
    keys = list(REPORT_KEYS.values())
    counted = report_keys(lines, site).groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("num"), F.grouping_id().alias("_gid")
    )
    # grouping_id sets a bit for every key column NOT in the set (first column = highest bit).
    width = len(keys)
    kind = None
    for i, k in enumerate(keys):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        kind = F.when(F.col("_gid") == gid, F.lit(k)) if kind is None else kind.when(F.col("_gid") == gid, F.lit(k))
    return counted.withColumn("key_kind", kind).drop("_gid")


def finish_reports(
    counts: DataFrame,
    ranges: DataFrame,
    boards: DataFrame,
    site: str = DEFAULT_SITE,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> dict[str, DataFrame]:
    """Each file report from its slice of ``report_counts``."""
    defs = {
        "geo_traffic_share": R.geo_traffic_share(ranges, max_broadcast_rows),
        "top_articles": R.top_articles(site),
        "board_page_views": R.board_page_views(boards, max_broadcast_rows),
        "search_usage": R.search_usage(site),
        "navigation_usage": R.navigation_usage(site),
    }
    out = {}
    for name, key in REPORT_KEYS.items():
        part = counts.where(F.col("key_kind") == key).select(key, "num")
        if key in _SKIPS_NULL:
            part = part.where(F.col(key).isNotNull())
        out[name] = defs[name].finish(part, [])
    return out


def legacy_strings(reports: dict[str, DataFrame]) -> DataFrame:
    """Reports in the old two-text-column form: ``collection, c1, c2``.

    Collections and their two fields: pv_1 (ip, num), IP_rate_2 (loc, rate),
    Top50_3 (num, url), module_pv_4 (num, type), search_use_num_5 (search,
    num), navi_6 (type, num), direct_or_indirect_7 (type, num), danger_IP_8
    (num, ip). Composite keys print as ``(start,end,location)`` and
    ``[id,name,rank]``; the rate prints as a 32-bit float. An address prints as
    ``Some(ip)`` in danger_IP_8. What is missing prints as the old collections held it:
    an empty text in pv_1, otherwise ``None``. Lines whose address is in no range, which had
    no form there, print ``unmatched``.
    """
    place = (
        F.when(F.col("status") == "matched", tuple_text("start_num", "end_num", "location"))
        .when(F.col("status") == "no_ip", F.lit("None"))
        .otherwise(F.col("status"))
    )
    forms = {
        "page_views_by_ip": ("pv_1", F.coalesce("ip", F.lit("")), F.col("num")),
        "geo_traffic_share": ("IP_rate_2", place, float_text("rate")),
        "top_articles": ("Top50_3", F.col("num"), F.col("url")),
        "board_page_views": ("module_pv_4", F.col("num"), row_text("id", "name", "rank")),
        "search_usage": ("search_use_num_5", F.col("search"), F.col("num")),
        "navigation_usage": ("navi_6", F.col("type"), F.col("num")),
        "direct_vs_referred": ("direct_or_indirect_7", F.col("type"), F.col("num")),
        "suspicious_ips": ("danger_IP_8", F.col("num"), F.coalesce(F.concat(F.lit("Some("), "ip", F.lit(")")), F.lit("None"))),
    }
    parts = []
    for name, df in reports.items():
        collection, c1, c2 = forms[name]
        parts.append(
            df.select(F.lit(collection).alias("collection"), c1.cast("string").alias("c1"), c2.cast("string").alias("c2"))
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
