"""Graph algorithms as iterated DataFrame joins: connected components and PageRank.

Both iterate joins and aggregates on the executors and cut the lineage with reliable
checkpoints in the shared checkpoint folder, so a lost executor recomputes at most one round.
Only convergence flags (one number per iteration) reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) long pairs.

    Every node points at its smallest neighbour or itself; pointers are followed to their end, and
    edges then join the ends. Each round leaves at most half of the nodes, and only edges between
    different ends. Runs until no edge is left. Returns (node, component) with component the
    smallest node id of the component.
    """
    edges = checkpointed(edges.where("src IS NOT NULL AND dst IS NOT NULL").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct())
    labels = None
    while True:
        ends = F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("near")), F.struct(F.col("dst").alias("node"), F.col("src").alias("near")))
        ahead = checkpointed(edges.select(F.inline(ends)).groupBy("node").agg(F.least("node", F.min("near")).alias("end")))
        moved = True
        while moved:
            step = ahead.select(F.col("node").alias("end"), F.col("end").alias("next"))
            step = checkpointed(ahead.join(step, "end").select("node", F.col("next").alias("end"), (F.col("next") != F.col("end")).alias("moved")))
            moved = not step.where("moved").isEmpty()
            ahead = step.select("node", "end")
        if labels is None:
            labels = ahead.select("node", F.col("end").alias("component"))
        else:
            found = ahead.select(F.col("node").alias("component"), "end")
            labels = checkpointed(labels.join(found, "component", "left").select("node", F.coalesce("end", "component").alias("component")))
        for column in ("src", "dst"):
            edges = edges.join(ahead.select(F.col("node").alias(column), "end"), column).drop(column).withColumnRenamed("end", column)
        edges = checkpointed(edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
        if edges.isEmpty():
            return labels


def pagerank(
    edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 1000,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of a weighted directed graph (src, dst, weight) over ``nodes`` (node).

    A node's rank is split over its out-edges by weight; nodes without out-edges spread theirs
    uniformly; teleport is uniform; ranks sum to 1. Power iteration until the largest change
    of one step is below ``tol``, checked every ``check_every`` steps. Raises RuntimeError if that
    takes more than ``max_rounds`` steps.
    """
    nodes = checkpointed(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = checkpointed(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    )
    dangling_nodes = checkpointed(nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left_anti"))
    ranks = checkpointed(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    for i in range(max_rounds):
        dangling = dangling_nodes.join(ranks, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d"))
        contrib = norm.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n
        new = nodes.join(contrib, "node", "left").crossJoin(F.broadcast(dangling)).select(
            "node", (F.lit(base) + damping * (F.coalesce("c", F.lit(0.0)) + F.col("d") / n)).alias("rank")
        )
        new = checkpointed(new)
        if (i + 1) % check_every == 0:
            # The change of the last step; both sides are checkpointed, so this is one small job.
            delta = new.alias("n").join(ranks.alias("o"), "node").agg(
                F.max(F.abs(F.col("n.rank") - F.col("o.rank"))).alias("m")
            ).collect()[0]["m"]
            if delta is None or delta < tol:
                return new
        ranks = new
    raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} steps")
