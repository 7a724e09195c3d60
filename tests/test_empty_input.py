"""Empty tables give empty reports, never failures."""

from __future__ import annotations

import os

import pytest

from logweave.jobs import batch as B
from logweave.jobs import streams as S
from logweave.jobs.daily import daily_site_reports

TABLES = ["weblog_lines", "front_log_lines", "ip_range_lines", "board_json_lines", "socket_lines", "log_messages"]


@pytest.fixture(scope="module")
def empty_dir(spark, odd, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(0).write.parquet(
            os.path.join(target, f"{name}.parquet")
        )
    return target


@pytest.mark.parametrize(
    "job",
    [B.page_views_by_ip, B.geo_traffic_share, B.top_articles, B.board_page_views, B.suspicious_ips, B.urls_by_visitor, B.attack_periods, B.search_success, B.broken_links, daily_site_reports],
)
def test_batch_reports_are_empty(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_combined_job_reports_zeros(spark, empty_dir):
    rows = {r["report"]: (r["rows_written"], r["num_total"]) for r in B.batch_log_reports(spark, empty_dir).collect()}
    assert rows == {name: (0, 0) for name in rows} and len(rows) == 5


def test_streams_on_an_empty_topic(spark, empty_dir):
    assert S.stream_traffic_reports(spark, empty_dir).count() == 0
    assert S.page_views_by_ip_stream(spark, empty_dir).count() == 0
    assert S.stream_word_count(spark, empty_dir).count() == 0
