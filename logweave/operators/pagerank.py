"""Weighted PageRank as iterated DataFrame joins.

Nodes without out-edges spread their score evenly over all nodes, which only scales the others'
share alike. So the scores are those of a walk that ends at such nodes, divided by their sum, and
a step needs no totals: it joins the links to the current values and sums per target node, with
one shuffle. The links are kept dealt out by source node, as the sums are.
Lineage is cut by writing the values to the session's checkpoint folder every few steps, so a
lost executor recomputes at most those steps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import materialize

#: A step takes a fraction of a second on so many links; with fewer, starting its tasks takes longer.
LINKS_PER_TASK = 250_000


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
    check_every: int = 5,
) -> DataFrame:
    """Scores of ``s(v) = (1-d)/n + d * (sum_u s(u) w(u,v)/W(u) + D/n)``.

    ``edges`` has ``src, dst, w`` (one row per pair, w > 0) and is computed once. Nodes are all
    endpoints. Returns ``node, score``; scores sum to 1. Iterates until the
    L1 change of ``check_every`` steps together is below ``tol`` or ``max_iter`` steps have run.
    """
    edges = materialize(edges.select("src", "dst", "w"), "pagerank_edges")
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    links = edges.join(out_weight, "src").select("src", "dst", (damping * F.col("w") / F.col("_W")).alias("p"))
    parts = edges.count() // LINKS_PER_TASK + 1
    links = links.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)

    def summed(parts_of_gain: DataFrame) -> DataFrame:
        return parts_of_gain.repartition(parts, "node").groupBy("node").agg(F.sum("gain").alias("gain"))

    # What a node gets from others, in units of what every node has of its own; no row: nothing.
    gains = materialize(summed(links.select(F.col("dst").alias("node"), F.col("p").alias("gain"))), "pagerank_gains")
    step = 1
    while step < max_iter:
        new = gains.repartition(parts, "node")
        for _ in range(min(check_every, max_iter - step)):
            step += 1
            passed_on = F.col("p") * (1.0 + F.coalesce("gain", F.lit(0.0)))
            reached = links.join(new.withColumnRenamed("node", "src"), "src", "left")
            new = summed(reached.select(F.col("dst").alias("node"), passed_on.alias("gain")))
        new = materialize(new, "pagerank_gains")
        change, total = (
            new.join(gains.withColumnRenamed("gain", "_old"), "node")
            .agg(F.sum(F.abs(F.col("gain") - F.col("_old"))), F.sum("gain")).first()
        )
        gains = new
        if change is None or change < tol * total:
            break
    links.unpersist()

    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    values = nodes.join(gains, "node", "left").select("node", (1.0 + F.coalesce("gain", F.lit(0.0))).alias("_value"))
    values = materialize(values, "pagerank_values")
    return values.select("node", (F.col("_value") / values.agg(F.sum("_value")).scalar()).alias("score"))
