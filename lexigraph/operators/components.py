"""Connected components of an undirected graph given as an edge table.

Each round rewires every edge towards the smallest node of its
neighbourhood, first for larger and then for smaller neighbours, until
every component is a star around its smallest node.  A node's edges are
never gathered in one place: its smallest neighbour is a partial minimum,
and the joins that spread it can be split by the adaptive planner, so hubs
are no bottleneck.  The number of rounds grows with the logarithm of the
longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.session import stage_table


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node, root: every node of an edge with the smallest node reachable from it.

    Self-links only make their node appear; edges with a null end are ignored.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    alone = ends.where("u = v").select(F.col("u").alias("node"))
    links = stage_table(_downward(ends.where("u != v")).distinct(), "components")
    before = None
    while (state := _state(links)) != before:
        before = state
        links = stage_table(_to_smallest(_to_larger(links)), "components")
    rooted = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    tops = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    linked = rooted.unionByName(tops)
    lonely = alone.distinct().join(linked, "node", "left_anti").select("node", F.col("node").alias("root"))
    return linked.unionByName(lonely)


def _downward(ends: DataFrame) -> DataFrame:
    return ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _state(links: DataFrame) -> tuple:
    # Two rounds with the same edge set have the same count and hash sum.
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = links.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return larger.join(lowest, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lowest.select("u", F.col("m").alias("v")).unionByName(others).distinct()
