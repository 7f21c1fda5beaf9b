"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import staged

MAX_STEPS = 60


def _nearest(edges: DataFrame) -> DataFrame:
    """``u, v, m``: every edge with the smallest node among ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(u, v)``; a component is named by its smallest node.

    Alternates two steps that hang each node's neighbours on the smallest of them until only
    stars are left; the number of steps grows with the logarithm of the longest chain. Edges with
    a null end and loops are ignored.
    """
    links = staged(edges.select("u", "v").where("u <> v").distinct(), "links")
    before = None
    for _ in range(MAX_STEPS):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        hung = _nearest(down)
        small = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            hung.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        links = staged(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = now
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")
