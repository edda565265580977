"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import save_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node on a link (``a``, ``b``).

    Each round points all larger neighbours of a node at the smallest one, then all smaller
    neighbours and the node itself, until every component is a star around its smallest node.
    Rounds grow with the logarithm of the longest path. Every round's table is written to
    ``folder`` on shared storage, so a lost executor costs a re-read.
    """

    def stars(edges: DataFrame, path: str, larger: bool) -> DataFrame:
        both = edges.select("a", "b") if not larger else edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a")
        if larger:
            out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return save_table(out.where("a != b").distinct(), path)

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    seen, step = None, 0
    while True:
        edges = stars(stars(edges, f"{folder}/{step}-large", True), f"{folder}/{step}-small", False)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, step = now, step + 1
