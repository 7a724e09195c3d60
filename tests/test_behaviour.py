"""Crawler scores, behaviour clusters and the hourly forecast on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.jobs import batch as B
from logweave.plans import behaviour as H


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _verdicts(spark, data_dir):
    return H.settled_reviews(B.read_table(spark, data_dir, "address_reviews"))


def test_crawlers_are_found_among_unseen_addresses(spark, sf001):
    """Each half of the reviewed addresses is scored by a model that learned from the other half."""
    features = H.client_features(B.front_log_of(spark, sf001)).cache()
    verdicts, half = _verdicts(spark, sf001).cache(), F.pmod(F.xxhash64("ip"), F.lit(2))
    scored = []
    for k in (0, 1):
        model = H.fit_crawler_model(features, verdicts.where(half == k))
        unseen = verdicts.where(half != k).withColumnRenamed("is_crawler", "verdict")
        scored += H.score_clients(features, model).join(unseen, "ip").collect()
    crawlers, people = [r for r in scored if r["verdict"]], [r for r in scored if not r["verdict"]]
    auc, by_volume = (_auc([(r[c], int(r["verdict"])) for r in scored]) for c in ("score", "lines"))
    found, wrong = sum(r["is_crawler"] for r in crawlers), sum(r["is_crawler"] for r in people)
    assert auc > 0.97 > by_volume
    assert found >= 0.8 * len(crawlers) and wrong <= 0.02 * len(people)


def test_contradicting_and_undecided_reviews(spark):
    reviews = [("a", True), ("a", True), ("b", True), ("b", False), ("c", None), ("d", None), ("d", False)]
    found = H.settled_reviews(spark.createDataFrame(reviews, "client_ip string, is_crawler boolean"))
    assert {tuple(r) for r in found.collect()} == {("a", True), ("d", False)}


def test_crawler_scores_cover_every_client(spark, sf0001):
    scores = B.crawler_detection(spark, sf0001)
    clients = B.front_log_of(spark, sf0001).where(F.col("client_ip").isNotNull()).select("client_ip").distinct().count()
    assert scores.where("score between 0 and 1").count() == scores.count() == clients


def test_clusters_separate_crawlers_from_readers(spark, sf001):
    """Clusters know nothing of the reviews, which tell most of their members apart."""
    clusters = B.visitor_clusters(spark, sf001)
    found = {(r["profile"], r["is_crawler"]): r["count"] for r in clusters.join(_verdicts(spark, sf001), "ip").groupBy("profile", "is_crawler").count().collect()}
    crawlers = sum(n for (_, crawler), n in found.items() if crawler)
    assert found["crawler-like", True] > 0.8 * crawlers
    assert found["crawler-like", True] > found.get(("crawler-like", False), 0)
    volume = {r["profile"]: r["lines"] for r in clusters.groupBy("profile").agg(F.avg("lines").alias("lines")).collect()}
    assert volume["heavy reader"] > 3 * volume["casual visitor"]


def test_models_read_the_log_once(spark, sf0001):
    """What is left to run after training reads the written features, not the log."""
    for job in (B.crawler_detection, B.visitor_clusters):
        files = job(spark, sf0001).inputFiles()
        assert files and not [f for f in files if "_lines" in f]


def test_forecast_beats_flat_mean_on_held_out_day(spark, sf001):
    hourly = H.hourly_views(B.parsed_of(spark, sf001)).cache()
    last = hourly.agg(F.max(F.to_date("hour"))).first()[0]
    history = hourly.where(F.to_date("hour") < F.lit(last))
    actual = {r["hour"]: r["views"] for r in hourly.where(F.to_date("hour") == F.lit(last)).collect()}
    forecast = {r["hour"]: r["forecast_views"] for r in H.hourly_traffic_forecast(history).collect()}
    assert len(forecast) == 24
    flat = history.agg(F.avg("views")).first()[0]
    err = sum(abs(forecast[h] - actual.get(h, 0)) for h in forecast)
    flat_err = sum(abs(flat - actual.get(h, 0)) for h in forecast)
    assert err < flat_err
