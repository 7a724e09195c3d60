"""The combined report job and the legacy string export."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.jobs import batch as B


def test_batch_log_reports_match_single_reports_and_rerun(spark, odd):
    first = {r["report"]: (r["rows_written"], r["num_total"]) for r in B.batch_log_reports(spark, odd).collect()}
    second = {r["report"]: (r["rows_written"], r["num_total"]) for r in B.batch_log_reports(spark, odd).collect()}
    assert first == second
    singles = {
        "geo_traffic_share": B.geo_traffic_share,
        "top_articles": B.top_articles,
        "board_page_views": B.board_page_views,
        "search_usage": B.search_usage,
        "navigation_usage": B.navigation_usage,
    }
    for name, fn in singles.items():
        df = fn(spark, odd)
        want = (df.count(), df.agg(F.coalesce(F.sum("num"), F.lit(0))).first()[0])
        assert first[name] == want, name
    out = B.output_dir(spark, "batch_log_reports", odd)
    geo = spark.read.parquet(f"{out}/geo_traffic_share")
    ref = B.geo_traffic_share(spark, odd)
    assert sorted(map(tuple, geo.select("status", "start_num", "num").collect()), key=str) == sorted(
        map(tuple, ref.select("status", "start_num", "num").collect()), key=str
    )


def test_legacy_strings(spark, odd):
    rows = B.legacy_report_strings(spark, odd)
    assert rows.columns == ["collection", "c1", "c2"]
    kinds = {r["collection"] for r in rows.select("collection").distinct().collect()}
    assert {"IP_rate_2", "Top50_3", "module_pv_4", "pv_1", "direct_or_indirect_7", "danger_IP_8"} <= kinds
    geo = rows.where(F.col("collection") == "IP_rate_2").collect()
    # Lines without an address and lines in no range have a text of their own, once each.
    others = sorted(r["c1"] for r in geo if not (r["c1"].startswith("(") and r["c1"].endswith(")")))
    assert others == ["None", "unmatched"]
    # Every value is text, also where something is missing.
    assert all(isinstance(v, str) for r in rows.collect() for v in (r["c1"], r["c2"]))
    assert rows.where("collection = 'pv_1' and c1 = ''").count() == 1
    busiest = rows.where("collection = 'danger_IP_8'")
    assert busiest.where(~F.col("c2").rlike(r"^(Some\(\d+\.\d+\.\d+\.\d+\)|None)$")).count() == 0
