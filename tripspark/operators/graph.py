"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both iterate joins and aggregates over an edge table until they converge. Plans would grow with
every iteration, so each iteration's vector is written to the shared checkpoint folder and read
back; that also bounds what a lost executor forces Spark to recompute. Each iteration
touches one row per edge and one per node - never all pairs of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripspark.session import cut_lineage, materialize, scratch_path


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 5e-7,
    max_iterations: int = 1000,
) -> DataFrame:
    """PageRank of a weighted directed graph given as ``(src, dst, weight)``.

    ``rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / W(u) + dangling mass / N)``
    where ``W(u)`` is ``u``'s total out-weight and nodes without out-weight spread their rank
    evenly. Power iteration stops when the largest change of any rank guarantees an error below
    ``relative_error`` times the smallest possible rank, ``(1-d)/N``. Returns ``(node, rank)``,
    ranks summing to 1.

    Every iteration is one small job: the new vector is checkpointed, and while it is written an
    observation collects the largest change and the rank mass of dangling nodes for the next
    iteration, so no extra pass or scalar subquery is needed.
    """
    nodes = cut_lineage(edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p"))
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_out"))
    rank = cut_lineage(nodes.join(has_out, "node", "left").select("node", F.coalesce("_out", F.lit(False)).alias("_out"), F.lit(1.0 / n).alias("rank")))
    dangling = rank.where(~F.col("_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    # Power iteration error is at most change * d / (1 - d).
    tolerance = relative_error * (1 - damping) / n * (1 - damping) / damping
    work = scratch_path(edges.sparkSession, "pagerank")
    for i in range(max_iterations):
        flow = transitions.join(rank.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("_p")).alias("_in")
        )
        nxt = rank.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node",
            "_out",
            F.col("rank").alias("_prev"),
            (F.lit((1 - damping) / n) + damping * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
        )
        obs = Observation(f"pagerank_{i}")
        nxt = nxt.observe(
            obs,
            F.max(F.abs(F.col("rank") - F.col("_prev"))).alias("change"),
            F.coalesce(F.sum(F.when(~F.col("_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        )
        rank = materialize(nxt.drop("_prev"), f"{work}/iteration={i}")
        metrics = obs.get
        dangling = metrics["dangling"]
        if metrics["change"] is not None and metrics["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iterations} iterations")
    return rank.select("node", "rank")


def connected_components(nodes: DataFrame, links: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Label every node with the smallest node id reachable through undirected ``links``.

    ``nodes`` has a ``node`` column, ``links`` has ``(a, b)``. Min-label propagation: each round
    every node takes the smallest label among itself and its neighbours, until no label moves.
    Returns ``(node, component)``.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    work = scratch_path(nodes.sparkSession, "components")
    for i in range(max_iterations):
        offered = both.join(labels.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("_offer")
        )
        nxt = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("_offer", F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        nxt = materialize(nxt, f"{work}/round={i}")
        moved = nxt.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt.drop("_old")
        if moved == 0:
            break
    else:
        raise RuntimeError(f"components have not settled after {max_iterations} rounds")
    return labels.withColumnRenamed("label", "component")
