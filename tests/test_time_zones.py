"""Hours and days are UTC whatever the session time zone."""

from __future__ import annotations

from collections import Counter

import pytest

from logweave.jobs import batch as B

JOBS = [
    B.traffic_by_hour,
    B.unique_visitors,
    B.top_articles_daily,
    B.first_seen_visitors_daily,
    B.parse_log_fields,
    B.approx_time_taken_quantiles,
    B.hourly_traffic_forecast,
    B.log_file_quality,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_a_half_hour_time_zone(spark, odd, job):
    utc = Counter(map(tuple, job(spark, odd).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = Counter(map(tuple, job(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
