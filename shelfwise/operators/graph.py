"""PageRank over the tag co-occurrence graph, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             steps_per_checkpoint: int = 5) -> DataFrame:
    """Stationary PageRank of ``nodes(node)`` over weighted undirected ``edges(a, b, w)``.

    Each node passes rank to its neighbours in proportion to edge weight; nodes without edges
    spread theirs evenly; everyone also receives (1 - damping) / N. Iterates until the total
    change over a round of ``steps_per_checkpoint`` iterations is below ``tol``; each round
    is one job whose result is checkpointed, which cuts the lineage.
    """
    nodes = nodes.select("node").checkpoint()
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w"))
    out_w = directed.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = directed.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_nodes = nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left_anti").select("node").checkpoint()
    while True:
        start = ranks
        for _ in range(steps_per_checkpoint):
            ranks = _step(ranks, share, dangling_nodes, nodes, n, damping)
        ranks = ranks.join(start.select("node", F.col("rank").alias("_start")), "node").checkpoint()
        delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_start")))).first()[0]
        ranks = ranks.drop("_start")
        if delta < tol:
            return ranks


def _step(ranks: DataFrame, share: DataFrame, dangling_nodes: DataFrame, nodes: DataFrame, n: int,
          damping: float) -> DataFrame:
    dangling = ranks.join(dangling_nodes, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d"))
    flow = share.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("p") * F.col("rank")).alias("inflow"))
    return nodes.join(flow, "node", "left").crossJoin(F.broadcast(dangling)).select(
        "node", ((1 - damping) / n + damping * (F.coalesce("inflow", F.lit(0.0)) + F.col("d") / n)).alias("rank"))
