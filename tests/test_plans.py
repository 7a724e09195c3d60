"""Physical plans: everything stays in the JVM, joins are hash joins, scans are pruned."""

from __future__ import annotations

import pytest

from logweave.jobs import batch as B
from logweave.jobs import operators as O

BATCH_JOBS = {
    "page_views_by_ip": B.page_views_by_ip,
    "geo_traffic_share": B.geo_traffic_share,
    "top_articles": B.top_articles,
    "board_page_views": B.board_page_views,
    "navigation_usage": B.navigation_usage,
    "suspicious_ips": B.suspicious_ips,
    "urls_by_visitor": B.urls_by_visitor,
    "word_count": B.word_count,
    "log_file_quality": B.log_file_quality,
    "traffic_by_hour": B.traffic_by_hour,
    "unique_visitors": B.unique_visitors,
    "first_seen_visitors_daily": B.first_seen_visitors_daily,
    "top_articles_daily": B.top_articles_daily,
    "top_articles_by_location": B.top_articles_by_location,
    "board_traffic_by_location": B.board_traffic_by_location,
    "client_ip_locations": B.client_ip_locations,
    "geo_share_by_location": B.geo_share_by_location,
    "coalesce_ip_ranges": B.coalesce_ip_ranges,
    "unknown_board_ids": B.unknown_board_ids,
    "referrer_hosts": B.referrer_hosts,
    "approx_top_articles": B.approx_top_articles,
    "join_board_lookup": O.join_board_lookup_job,
}


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_no_nested_loop(spark, sf0001, name):
    plan = _plan(BATCH_JOBS[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "NestedLoopJoin", "CartesianProduct"):
        assert node not in plan, (name, node)


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(B.top_articles(spark, sf0001))


def test_scan_reads_only_the_line(spark, sf0001):
    plan = _plan(B.page_views_by_ip(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in plan


def test_range_join_is_broadcast_hash(spark, sf0001):
    plan = _plan(B.geo_traffic_share(spark, sf0001))
    assert "BroadcastHashJoin" in plan
