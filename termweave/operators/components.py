"""Connected components of a graph given as a table of edges.

Every round links each node's neighbours to the smallest node in reach (first
the larger ones, then the smaller ones), so long chains halve and the number of
rounds grows with the logarithm of the component size. Each step is a partially
aggregated minimum and an equi-join; no neighbour list and no component is ever
collected, and a hub's edges are spread like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.sources.store import materialize


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` edges to ``(node, component)``, one row per node that has an edge
    to another node; ``component`` is the smallest node reachable.

    Edges may repeat, point either way or join a node to itself; edges with a null
    end are ignored. A table without edges gives an empty result.
    """
    links = materialize(edges.where("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        links = materialize(_link_smaller(_link_larger(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
