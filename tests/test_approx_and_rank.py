"""Approximate reports within their error bounds, and PageRank against NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from logweave.jobs import batch as B
from logweave.operators.pagerank import weighted_pagerank
from logweave.plans.threads import thread_edges


def test_approx_unique_visitors_daily(spark, sf001):
    exact = {r["day"]: r for r in B.unique_visitors(spark, sf001).collect()}
    approx = B.approx_unique_visitors_daily(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["day"]]
        assert r["views"] == e["views"]
        assert abs(r["visitors"] - e["visitors"]) <= 0.05 * e["visitors"]
        assert r["visitors"] >= 1


def test_approx_time_taken_quantiles(spark, sf001):
    parsed = B.parsed_of(spark, sf001)
    got = {r["hour"]: r for r in B.approx_time_taken_quantiles(spark, sf001).collect()}
    values: dict = {}
    for r in parsed.select(F.date_trunc("hour", "event_time").alias("h"), "time_taken").collect():
        values.setdefault(r["h"], []).append(r["time_taken"])
    for hour, vals in values.items():
        vals.sort()
        n = len(vals)
        g = got[hour]
        assert g["lines"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = int(np.searchsorted(vals, g[col], "left"))
            hi = int(np.searchsorted(vals, g[col], "right"))
            assert g[col] in vals
            # Some rank of the reported value lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_top_articles(spark, sf001):
    from logweave.plans.articles import _with_url
    from logweave.sources.logs import log_lines

    counts = {
        r["url"]: r["n"]
        for r in _with_url(log_lines(spark, sf001), "http://www.bitforum.example").groupBy("url").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c50 = ranked[49] if len(ranked) >= 50 else 0
    got = {r["url"]: r["num"] for r in B.approx_top_articles(spark, sf001).collect()}
    assert len(got) <= 50
    for url, c in counts.items():
        if c >= c50 + 0.002 * total:
            assert url in got
    for url, num in got.items():
        assert counts[url] >= c50 - 0.002 * total
        assert abs(num - counts[url]) <= 0.001 * total


def test_thread_link_rank_matches_numpy(spark, sf001):
    edges = thread_edges(B.parsed_of(spark, sf001)).collect()
    nodes = sorted({e["src"] for e in edges} | {e["dst"] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e["src"]], idx[e["dst"]]] += e["w"]
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = (w / np.where(out == 0, 1, out)[:, None]).T @ s
        dangling = s[out == 0].sum()
        s_new = 0.15 / n + 0.85 * (contrib + dangling / n)
        if np.abs(s_new - s).sum() < 1e-15:
            s = s_new
            break
        s = s_new
    got = {r["thread_id"]: r["score"] for r in B.thread_link_rank(spark, sf001).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in idx.items():
        assert abs(got[v] - s[i]) < 1e-9


def test_pagerank_computes_its_links_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def weight(x):
        computed.add(1)
        return float(x)

    links = spark.createDataFrame([(1, 2, 1), (1, 3, 3), (2, 1, 2)], "src long, dst long, w long").withColumn("w", weight("w"))
    scores = {r["node"]: r["score"] for r in weighted_pagerank(links).collect()}
    assert computed.value == 3
    # Node 3 has no links of its own and gives its score to all.
    spread = 0.05 + 0.85 * scores[3] / 3
    assert abs(scores[1] - spread - 0.85 * scores[2]) < 1e-9
    assert abs(scores[2] - spread - 0.85 * scores[1] / 4) < 1e-9
    assert abs(scores[3] - spread - 0.85 * scores[1] * 3 / 4) < 1e-9


def test_pagerank_of_no_links_is_empty(spark):
    assert weighted_pagerank(spark.createDataFrame([], "src long, dst long, w double")).collect() == []
