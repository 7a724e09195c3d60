"""Client behaviour: crawler scores, behaviour clusters and an hourly forecast.

The first two start from per-client traffic features aggregated from the parsed
log (one partial aggregate per task, then one row per client address). These are
written once, so that the many passes of a model's training never read the log.

* ``crawler_scores``: a random forest learns from addresses that people have reviewed, and
  scores all others, also crawlers that pose as browsers.
* ``visitor_clusters``: k-means on traffic alone; clusters are named by how much their members
  read and how often they come without a referrer.
* ``hourly_traffic_forecast``: views per hour of the next day from the same
  hour of recent days, scaled by the recent daily level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import columns as C
from logweave.session import materialize

# User-agent words that announce an automated client (case-insensitive).
ROBOT_AGENT_PATTERN = r"(?i)(bot|spider|crawl|slurp|curl|wget|python|java/|fetch|scrapy|httpclient|go-http)"

TRAFFIC_FEATURES = [
    "static_share",
    "thread_share",
    "log_lines",
    "log_pages",
    "no_referrer_share",
    "error_share",
    "night_share",
    "log_lines_per_active_hour",
    "active_hour_share",
]
CRAWLER_FEATURES = [*TRAFFIC_FEATURES, "robot_agent"]
CLUSTER_FEATURES = ["log_referred", "log_unreferred"]


def client_features(parsed: DataFrame) -> DataFrame:
    """One row per client address with traffic features and the robot-agent flag."""
    hour = C.utc_hour("event_time")
    per_hour = parsed.groupBy("client_ip", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("referrer").isNull(), 1)).alias("no_ref"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
        F.count(F.when(F.col("uri_stem").rlike(r"^/static/|\.(css|js|png|jpg|gif|ico)$"), 1)).alias("static"),
        F.count(F.when(F.col("uri_stem").startswith("/thread-"), 1)).alias("threads"),
        F.max(F.coalesce(F.col("user_agent"), F.lit("")).rlike(ROBOT_AGENT_PATTERN).cast("int")).alias("robot"),
        F.approx_count_distinct("uri_stem").alias("pages_in_hour"),
    )
    per_client = per_hour.where(F.col("client_ip").isNotNull()).groupBy("client_ip").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("active_hours"),
        F.sum("no_ref").alias("no_ref"),
        F.sum("errors").alias("errors"),
        F.sum("static").alias("static"),
        F.sum("threads").alias("threads"),
        F.sum(F.when(C.utc_hour_of_day("hour") < 6, F.col("n")).otherwise(0)).alias("night"),
        F.max("robot").alias("robot_agent"),
        F.sum("pages_in_hour").alias("page_hours"),
        (F.max(F.unix_timestamp("hour")) - F.min(F.unix_timestamp("hour"))).alias("span_s"),
    )
    lines = F.col("lines").cast("double")
    return per_client.select(
        F.col("client_ip").alias("ip"),
        "lines",
        "robot_agent",
        F.log1p("lines").alias("log_lines"),
        F.log1p(F.col("lines") - F.col("no_ref")).alias("log_referred"),
        F.log1p("no_ref").alias("log_unreferred"),
        F.log1p("page_hours").alias("log_pages"),
        (F.col("no_ref") / lines).alias("no_referrer_share"),
        (F.col("errors") / lines).alias("error_share"),
        (F.col("static") / lines).alias("static_share"),
        (F.col("threads") / lines).alias("thread_share"),
        (F.col("night") / lines).alias("night_share"),
        F.log1p(lines / F.col("active_hours")).alias("log_lines_per_active_hour"),
        (F.col("active_hours") / (F.col("span_s") / 3600.0 + 1.0)).alias("active_hour_share"),
    )


def _vectors(features: DataFrame, scale: bool, names: list[str] = TRAFFIC_FEATURES):
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    assembled = VectorAssembler(inputCols=names, outputCol="raw").transform(features)
    if not scale:
        return assembled.withColumnRenamed("raw", "features"), None
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    return scaler.transform(assembled), scaler


def settled_reviews(reviews: DataFrame) -> DataFrame:
    """``ip, is_crawler``: one verdict for each reviewed address.

    Undecided reviews count for nothing. Addresses with contradicting verdicts are left out.
    """
    verdicts = reviews.where(F.col("is_crawler").isNotNull()).groupBy(F.col("client_ip").alias("ip"))
    settled = verdicts.agg(F.min("is_crawler").alias("is_crawler"), F.max("is_crawler").alias("other"))
    return settled.where("is_crawler = other").drop("other")


def fit_crawler_model(features: DataFrame, verdicts: DataFrame, seed: int = 7):
    """A random forest that tells crawlers from people, from the clients with a verdict."""
    from pyspark.ml.classification import RandomForestClassifier

    known = features.join(verdicts, "ip").withColumn("label", F.col("is_crawler").cast("double"))
    if known.select("label").distinct().count() < 2:
        raise ValueError("reviews of both crawlers and people are needed")
    data, _ = _vectors(known, scale=False, names=CRAWLER_FEATURES)
    return RandomForestClassifier(numTrees=100, maxDepth=5, seed=seed).fit(data)


def score_clients(features: DataFrame, model) -> DataFrame:
    """``ip, lines, robot_agent, score, is_crawler`` of every client; a score of a half or more is a crawler's."""
    from pyspark.ml.functions import vector_to_array

    data, _ = _vectors(features, scale=False, names=CRAWLER_FEATURES)
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    return scored.select("ip", "lines", F.col("robot_agent").cast("boolean").alias("robot_agent"), "score", (F.col("score") >= 0.5).alias("is_crawler"))


def crawler_scores(parsed: DataFrame, reviews: DataFrame) -> DataFrame:
    """``score_clients`` for all clients of a log, learned from the reviewed ones."""
    features = materialize(client_features(parsed), "client_features")
    return score_clients(features, fit_crawler_model(features, settled_reviews(reviews)))


def visitor_clusters(parsed: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``ip, cluster, profile, lines``: k-means behaviour clusters of clients.

    Clusters that read more than the average cluster are 'crawler-like' if most of their lines come
    without a referrer, else 'heavy reader'. The rest are 'casual visitor'.
    """
    from pyspark.ml.clustering import KMeans

    features = materialize(client_features(parsed), "client_features")
    data, _ = _vectors(features, scale=True, names=CLUSTER_FEATURES)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    assigned = model.transform(data).select("ip", "lines", "no_referrer_share", "log_lines", "cluster")
    profiles = assigned.groupBy("cluster").agg(F.avg("no_referrer_share").alias("alone"), F.avg("log_lines").alias("volume"))
    busy = F.col("volume") > F.avg("volume").over(Window.partitionBy())  # k rows
    profile = F.when(busy & (F.col("alone") > 0.5), "crawler-like").when(busy, "heavy reader").otherwise("casual visitor")
    named = profiles.select("cluster", profile.alias("profile"))
    return assigned.join(F.broadcast(named), "cluster").select("ip", "cluster", "profile", "lines")


def hourly_views(parsed: DataFrame) -> DataFrame:
    """``hour, views`` of the parsed log."""
    return parsed.groupBy(C.utc_hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("views"))


def hourly_traffic_forecast(hourly: DataFrame) -> DataFrame:
    """``hour, forecast_views`` for the day after the last full day of ``hourly``.

    Each hour is forecast as its mean over all full days of the history. The
    last day counts as full if its last hour has views.
    """
    daily = hourly.where(F.col("hour").isNotNull()).select(C.utc_date("hour").alias("day"), C.utc_hour_of_day("hour").alias("h"), "views")
    newest = daily.agg(F.max(F.struct("day", "h")).alias("t"))
    span = newest.select(F.when(F.col("t.h") == 23, F.col("t.day")).otherwise(F.date_sub("t.day", 1)).alias("last_day"))
    full = daily.join(F.broadcast(span), F.col("day") <= F.col("last_day"))
    days = full.agg((F.datediff(F.max("day"), F.min("day")) + 1).alias("days"))
    profile = full.groupBy("h").agg(F.sum("views").alias("views"))
    hours = span.select("last_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).where("last_day is not null")
    return hours.join(profile, "h", "left").select(
        F.timestamp_seconds(F.unix_date(F.date_add("last_day", 1)).cast("bigint") * 86400 + F.col("h") * 3600).alias("hour"),
        F.round(F.coalesce(F.col("views") / days.scalar(), F.lit(0.0))).cast("bigint").alias("forecast_views"),
    )
