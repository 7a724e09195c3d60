"""Whole-log invariants of the reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.jobs import batch as B


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _lines(spark, d):
    return spark.read.parquet(f"{d}/weblog_lines.parquet").count()


def test_shares_sum_to_one(spark, data):
    for job in (B.geo_traffic_share, B.geo_share_by_location, B.referrer_hosts):
        total = job(spark, data).agg(F.sum("rate")).first()[0]
        assert abs(total - 1.0) < 1e-9, job.__name__


def test_every_line_counted_once(spark, data):
    n = _lines(spark, data)
    for job in (B.page_views_by_ip, B.direct_vs_referred, B.geo_traffic_share):
        assert job(spark, data).agg(F.sum("num")).first()[0] == n, job.__name__


def test_enrichment_has_one_row_per_line(spark, data):
    df = B.enrich_log_lines(spark, data)
    assert df.count() == _lines(spark, data) == df.select("line_id").distinct().count()


def test_ranges_and_rejects_partition_the_file(spark, data):
    kept = B.load_ip_ranges_job(spark, data).select("line_no")
    dropped = B.ip_range_rejects_job(spark, data).select("line_no")
    total = spark.read.parquet(f"{data}/ip_range_lines.parquet").count()
    assert kept.count() + dropped.count() == total
    assert kept.intersect(dropped).count() == 0
