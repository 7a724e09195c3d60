"""Thread importance from navigation between threads seen in the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.patterns import escape_regex, DEFAULT_SITE
from logweave.operators.pagerank import weighted_pagerank


def may_link_threads(line: str = "line", site: str = DEFAULT_SITE) -> Column:
    """Whether a log line has fields that begin like a thread's page and like a link from a thread.

    Lines without them give no edge, so they need not be parsed.
    """
    return F.col(line).contains(f" {site}/thread-") & F.col(line).contains(" /thread-")


def thread_edges(parsed: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """``src, dst, w``: lines whose referrer is thread ``src`` and page is thread ``dst``."""
    src = F.regexp_extract("referrer", "^" + escape_regex(site) + r"/thread-(\d+)-", 1)
    dst = F.regexp_extract("uri_stem", r"^/thread-(\d+)-\d+-\d+\.html$", 1)
    pairs = parsed.select(
        F.nullif(src, F.lit("")).try_cast("bigint").alias("src"),
        F.nullif(dst, F.lit("")).try_cast("bigint").alias("dst"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def thread_link_rank(parsed: DataFrame, site: str = DEFAULT_SITE, tol: float = 1e-10) -> DataFrame:
    """PageRank of threads over thread-to-thread navigation (``thread_id, score``)."""
    scores = weighted_pagerank(thread_edges(parsed, site), tol=tol)
    return scores.select(F.col("node").alias("thread_id"), "score")
