"""Triangles of a link graph, counted from their corner with the fewest neighbours.

Every pair of neighbours is directed from the node with fewer neighbours to the
one with more, ties by id.  A node then has at most about the square root of twice
the number of pairs ahead of it, however large a hub it is, and each triangle is
found once: as two nodes ahead of the same one that are neighbours themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.graph import link_targets, node_ids
from lexigraph.session import stage_table


def neighbour_pairs(lines: DataFrame) -> DataFrame:
    """u, v with u < v for any two nodes that a link joins."""
    links = link_targets(lines, F.col("id").alias("src")).where("src != dst")
    return links.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()


def directed_pairs(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """a, b, rank: each pair from its end with fewer neighbours; rank is the order of the other end."""
    order = degrees.select("id", F.struct("neighbours", "id").alias("rank"))
    ranked = pairs.join(order.toDF("u", "ru"), "u").join(order.toDF("v", "rv"), "v")
    first = F.col("ru") < F.col("rv")
    return ranked.select(
        F.when(first, F.col("u")).otherwise(F.col("v")).alias("a"), F.when(first, F.col("v")).otherwise(F.col("u")).alias("b"), F.greatest("ru", "rv").alias("rank")
    )


def open_pairs(directed: DataFrame) -> DataFrame:
    """a, b, c: two nodes b and c ahead of the same node a, in order."""
    other = directed.toDF("a", "c", "above")
    return directed.join(other, "a").where("rank < above").select("a", "b", "c")


def page_triangles(lines: DataFrame) -> DataFrame:
    """id, neighbours, triangles, clustering for every node of adjacency lines (id, links)."""
    pairs = stage_table(neighbour_pairs(lines), "neighbour-pairs")
    degrees = pairs.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    degrees = stage_table(degrees, "neighbour-counts")
    directed = stage_table(directed_pairs(pairs, degrees), "directed-pairs")
    closed = open_pairs(directed).join(directed.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"])
    triangles = closed.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    counted = node_ids(lines).join(degrees, "id", "left").join(triangles, "id", "left")
    n, found = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    share = F.when(n > 1, found / (n.cast("double") * (n - 1) / 2))
    return counted.select("id", n.alias("neighbours"), found.alias("triangles"), share.alias("clustering"))
