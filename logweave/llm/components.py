"""Connected components of large sparse graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize

#: More than any graph needs: the rounds grow with the logarithm of the longest chain, squared.
_MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for every node of `links` (`src, dst`, long).

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until all nodes hang on their root. Minima are combined before the shuffle, so a
    node with very many links is no bottleneck, and each round is written to the checkpoint
    folder. Nothing is collected; null ends are ignored.
    """
    edges = links.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    edges = materialize(edges, "components")
    before = None
    for _ in range(_MAX_ROUNDS):
        edges = materialize(_small_star(_large_star(edges)), "components")
        # a is always the larger end; the sum of the smaller ends falls until every a hangs on its root
        state = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError("components did not settle")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
