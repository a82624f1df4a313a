"""One damped PageRank step and graph inventories over adjacency lines.

Input is one row per valid adjacency line: id, rank, links.  Each line with
k links sends rank / k down every link, repeats and self-links included;
lines without links send nothing, so their rank is lost.  Two lines of one
id contribute separately and their link lists are merged.

Shares are summed with partial aggregation, so a hub that receives a large
share of all links costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.components import connected_components

DAMPING = 0.8
TELEPORT = 0.25


def link_targets(lines: DataFrame, *cols) -> DataFrame:
    """``cols`` and one row per link occurrence, as ``dst``.

    ``explode`` would let the optimizer add a non-empty-links filter below
    the parse and evaluate the field split twice; ``explode_outer`` followed
    by a null filter on the generated column keeps the split single.
    """
    return lines.select(*cols, F.explode_outer("links").alias("dst")).filter(F.col("dst").isNotNull())


def rank_contributions(lines: DataFrame) -> DataFrame:
    """file_name, line_no, pos, src, dst, share for every link of every line."""
    k = F.size("links")
    return (
        lines.select(
            "file_name",
            "line_no",
            F.col("id").alias("src"),
            F.posexplode_outer("links").alias("pos", "dst"),
            (F.col("rank") / k).alias("share"),
        )
        .filter(F.col("dst").isNotNull())
        .select("file_name", "line_no", F.col("pos").cast("int"), "src", "dst", "share")
    )


def rank_inflow(contributions: DataFrame) -> DataFrame:
    """id, inflow: the shares each node receives."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow"))


def line_inflow(lines: DataFrame) -> DataFrame:
    """id, inflow straight from lines, without keeping per-link positions."""
    shares = link_targets(lines, (F.col("rank") / F.size("links")).alias("share"))
    return shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow"))


def merged_links(lines: DataFrame) -> DataFrame:
    """id, links: the links of all lines of an id, in code-point order."""
    return lines.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("links"))).alias("links"))


def rank_adjacency_join(lines: DataFrame) -> DataFrame:
    """id, inflow, links for every node, including link targets without lines.

    Both sides are aggregated by id, so the full outer join reuses their
    partitioning instead of shuffling again.
    """
    inflow = line_inflow(lines)
    links = merged_links(lines)
    joined = links.join(inflow, "id", "full")
    return joined.select(
        "id",
        F.coalesce("inflow", F.lit(0.0)).alias("inflow"),
        F.coalesce("links", F.array().cast("array<string>")).alias("links"),
    )


def teleport_term(lines: DataFrame, damping: float, teleport: float | None):
    """(1 - damping) * teleport, where ``None`` means one over the node count."""
    if teleport is not None:
        return F.lit((1.0 - damping) * teleport)
    n = node_ids(lines).agg(F.count(F.lit(1))).scalar()
    return F.lit(1.0 - damping) / n


def pagerank_step(lines: DataFrame, damping: float = DAMPING, teleport: float | None = TELEPORT) -> DataFrame:
    """id, rank, links after one update: damping * inflow + (1 - damping) * teleport."""
    joined = rank_adjacency_join(lines)
    return joined.select(
        "id", (F.lit(damping) * F.col("inflow") + teleport_term(lines, damping, teleport)).alias("rank"), "links"
    )


def node_ids(lines: DataFrame) -> DataFrame:
    """id of every node: line ids and link targets."""
    return lines.select("id").union(link_targets(lines).select(F.col("dst").alias("id"))).distinct()


def graph_nodes(lines: DataFrame) -> DataFrame:
    """id, n_lines, out_degree, in_degree, dead_end for every node.

    Lines and link occurrences become rows of partial counts that one
    aggregation sums, so no join is needed and hubs are combined per task.
    """
    own = lines.select(
        "id",
        F.lit(1).cast("bigint").alias("n_lines"),
        F.size("links").cast("bigint").alias("out_degree"),
        F.lit(0).cast("bigint").alias("in_degree"),
    )
    targets = link_targets(lines).select(
        F.col("dst").alias("id"),
        F.lit(0).cast("bigint").alias("n_lines"),
        F.lit(0).cast("bigint").alias("out_degree"),
        F.lit(1).cast("bigint").alias("in_degree"),
    )
    nodes = own.unionByName(targets).groupBy("id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("out_degree").alias("out_degree"), F.sum("in_degree").alias("in_degree")
    )
    return nodes.withColumn("dead_end", F.col("out_degree") == 0)


def graph_components(lines: DataFrame) -> DataFrame:
    """id, component (its smallest id) and size for every node, links followed both ways."""
    links = link_targets(lines, F.col("id").alias("a")).select("a", F.col("dst").alias("b"))
    alone = lines.select(F.col("id").alias("a"), F.col("id").alias("b"))
    rooted = connected_components(links.unionByName(alone))
    sizes = rooted.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return rooted.join(sizes, "root").select(F.col("node").alias("id"), F.col("root").alias("component"), "size")


def out_degree(lines: DataFrame) -> DataFrame:
    return graph_nodes(lines).select("id", "out_degree")


def in_degree(lines: DataFrame) -> DataFrame:
    return graph_nodes(lines).select("id", "in_degree")


def dangling_rank_loss(lines: DataFrame, damping: float = DAMPING, teleport: float = TELEPORT) -> DataFrame:
    """One row: nodes, dead_end_lines, rank_in, rank_lost, rank_out."""
    line_totals = lines.agg(
        F.count(F.when(F.size("links") == 0, True)).alias("dead_end_lines"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_in"),
        F.coalesce(F.sum(F.when(F.size("links") == 0, F.col("rank"))), F.lit(0.0)).alias("rank_lost"),
    )
    step = pagerank_step(lines, damping, teleport).agg(
        F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_out")
    )
    return line_totals.select(
        step.select("nodes").scalar().alias("nodes"),
        "dead_end_lines",
        "rank_in",
        "rank_lost",
        step.select("rank_out").scalar().alias("rank_out"),
    )


def rank_delta(lines: DataFrame, damping: float = DAMPING, teleport: float = TELEPORT) -> DataFrame:
    """id, old_rank (summed over its lines), new_rank, delta."""
    old = lines.groupBy("id").agg(F.sum("rank").alias("old_rank"))
    new = pagerank_step(lines, damping, teleport).select("id", F.col("rank").alias("new_rank"))
    return new.join(old, "id", "left").select(
        "id", "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("delta")
    )
