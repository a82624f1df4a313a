"""How a directed link graph hangs together: strongly connected components and the regions around the largest.

Labels spread along links, each node keeping the smallest that reaches it.  One
update reads the labels once, so a block of updates runs as one job, and the join
with the links is left to the adaptive planner, which splits hubs.

The component of one well-linked page comes first: the nodes that it reaches and
that reach it.  In most link graphs it is the largest by far, and the nodes left
over fall apart into regions that no component crosses.  There, every node takes
the smallest id that reaches it as its colour; the nodes of a colour that lead back
to the node of that id are its component.  They are taken out, links between
colours are cut, and the rest is coloured again until no links are left.  The
number of updates grows with the longest of the shortest paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.graph import link_targets, node_ids
from lexigraph.session import stage_table

# Updates that run as one job.
BLOCK = 4


def _state(labels: DataFrame) -> tuple:
    return tuple(labels.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "label").cast("decimal(38,0)"))).first())


def spread(links: DataFrame, labels: DataFrame) -> DataFrame:
    """id, label: the smallest of ``labels`` (id, label) that reaches each node over ``links`` (a, b), if any does.

    ``links`` has a link from every node to itself, so that no node forgets its label.
    """
    labels, before = stage_table(labels, "labels"), None
    while (state := _state(labels)) != before:
        before = state
        for _ in range(BLOCK):
            labels = labels.join(links, F.col("id") == F.col("a")).groupBy(F.col("b").alias("id")).agg(F.min("label").alias("label"))
        labels = stage_table(labels, "labels")
    return labels


def reached(links: DataFrame, starts: DataFrame) -> DataFrame:
    """id of every node that a node of ``starts`` (id) reaches, itself included."""
    return spread(links, starts.select("id", F.lit(0).alias("label"))).select("id")


def turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _between(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links whose ends are both in ``groups`` (id, label) and have the same label."""
    begins, ends = groups.toDF("a", "begin"), groups.toDF("b", "end")
    return links.join(begins, "a").join(ends, "b").where("begin = end").select("a", "b")


def _around(links: DataFrame, id_: str) -> tuple[DataFrame, DataFrame]:
    """The nodes that a node reaches, and those that reach it."""
    start = links.sparkSession.createDataFrame([(id_,)], "id string")
    return reached(links, start), reached(turned(links), start)


def strong_components(links: DataFrame) -> DataFrame:
    """id, component for every node of ``links`` (a, b), which link every node to itself."""
    # Links with an end that nothing enters or leaves lie on no cycle.
    links = _without_ends(links)
    found = []
    while not links.where("a != b").isEmpty():
        colours = spread(links, links.select(F.col("a").alias("id"), F.col("a").alias("label")).distinct())
        within = stage_table(_between(links, colours), "links-of-a-colour")
        back = reached(turned(within), colours.where("id = label").select("id"))
        found.append(stage_table(colours.join(back, "id", "left_semi").select("id", F.col("label").alias("component")), "components"))
        rest = colours.join(back, "id", "left_anti")
        links = _without_ends(_between(within, rest))
    every = None
    for part in found:
        every = part if every is None else every.unionByName(part)
    return every if every is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)


def _without_ends(links: DataFrame) -> DataFrame:
    """``links`` without nodes that have no way in or no way out, some steps deep."""
    links = stage_table(links, "linked")
    for _ in range(BLOCK):
        real = links.where("a != b")
        inner = real.select(F.col("a").alias("id")).intersect(real.select(F.col("b").alias("id")))
        links = stage_table(links.join(inner.toDF("a"), "a", "left_semi").join(inner.toDF("b"), "b", "left_semi"), "linked")
    return links


def strongly_connected(lines: DataFrame) -> DataFrame:
    """id, component (its smallest id), size and region for every node of adjacency lines (id, links).

    The core is the largest component, of equally large ones that with the
    smallest id; other nodes reach it (in), are reached by it (out) or neither (other).
    """
    nodes = stage_table(node_ids(lines), "nodes")
    loops = nodes.select(F.col("id").alias("a"), F.col("id").alias("b"))
    links = stage_table(link_targets(lines, F.col("id").alias("a")).select("a", F.col("dst").alias("b")).union(loops).distinct(), "links")
    outward = links.where("a != b").groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).cast("double").alias("outward"))
    inward = links.where("a != b").groupBy(F.col("b").alias("id")).agg(F.count(F.lit(1)).cast("double").alias("inward"))
    pivot = outward.join(inward, "id").orderBy(F.desc(F.col("outward") * F.col("inward")), "id").select("id").first()
    if pivot is None:
        core, components = nodes.agg(F.min("id")).first()[0], nodes.select("id", F.col("id").alias("component"))
        after, before = nodes.where(F.col("id") == core), nodes.where(F.col("id") == core)
    else:
        after, before = _around(links, pivot.id)
        sides = nodes.join(after.withColumn("after", F.lit(1)), "id", "left").join(before.withColumn("before", F.lit(2)), "id", "left")
        sides = stage_table(sides.select("id", (F.coalesce("after", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("label")), "sides")
        first = sides.where("label = 3").select("id")
        smallest = first.agg(F.min("id")).first()[0]
        others = strong_components(_between(links, sides.where("label < 3")))
        found = first.select("id", F.lit(smallest).alias("component")).unionByName(others)
        components = nodes.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    components = stage_table(components, "strong-components")
    sizes = stage_table(components.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component-sizes")
    if pivot is not None:
        core = sizes.orderBy(F.desc("size"), "component").first().component
        if core != smallest:
            after, before = _around(links, core)
    region = (
        F.when(F.col("component") == F.lit(core), "core").when(F.col("before"), "in").when(F.col("after"), "out").otherwise("other")
    )
    placed = components.join(after.withColumn("after", F.lit(True)), "id", "left").join(before.withColumn("before", F.lit(True)), "id", "left")
    return placed.join(sizes, "component").select("id", "component", "size", region.alias("region"))
