"""Queries over ``rank_lines``: adjacency lines ``id rank link ...``.

Only valid lines take part (at least two fields, the second a decimal
number); malformed lines are reported by :func:`validate_rank_lines`.  In the
strict scan of a saved graph they stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexigraph.operators import graph as graph_ops
from lexigraph.operators.communities import link_communities as communities
from lexigraph.operators.hubs import hubs_and_authorities as hub_scores
from lexigraph.operators.iterate import RankIteration
from lexigraph.operators.reach import strongly_connected
from lexigraph.operators.seeded import SeededRanks
from lexigraph.operators.triangles import page_triangles as triangle_counts
from lexigraph.session import read_table, scratch_path
from lexigraph.sources import adjacency
from lexigraph.sources.tables import write_table


def rank_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "rank_lines")


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid adjacency lines: file_name, line_no, id, rank, links."""
    return adjacency.graph_lines(rank_lines(spark, tables))


def adjacency_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The saved graph as typed rows; a malformed line fails the job, since a rank run wrote every line."""
    return adjacency.strict_graph_lines(read_table(spark, tables, "saved_graph"))


def validate_rank_lines(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Every line's verdict; invalid lines are also written to a quarantine table."""
    verdicts = adjacency.validate_rank_lines(rank_lines(spark, tables))
    write_table(verdicts.filter(~F.col("is_valid")), quarantine or scratch_path(spark, "rank-quarantine"))
    return verdicts


def out_degree(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.out_degree(lines(spark, tables))


def in_degree(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.in_degree(lines(spark, tables))


def graph_nodes(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.graph_nodes(lines(spark, tables))


def graph_components(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.graph_components(lines(spark, tables))


def rank_contributions(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.rank_contributions(lines(spark, tables))


def rank_inflow(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.rank_inflow(graph_ops.rank_contributions(lines(spark, tables)))


def rank_adjacency_join(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.rank_adjacency_join(lines(spark, tables))


def pagerank_step(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.pagerank_step(lines(spark, tables))


def pagerank_step_uniform_teleport(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.pagerank_step(lines(spark, tables), teleport=None)


def dangling_rank_loss(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.dangling_rank_loss(lines(spark, tables))


def rank_delta(spark: SparkSession, tables: str) -> DataFrame:
    return graph_ops.rank_delta(lines(spark, tables))


def pagerank_n_steps(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    it = RankIteration(lines(spark, tables))
    return it.with_links(it.run_steps(steps))


def pagerank_uniform_fixed_point(spark: SparkSession, tables: str) -> DataFrame:
    it = RankIteration(lines(spark, tables), teleport=None)
    ranks, _ = it.converge()
    return it.with_links(ranks)


def rank_convergence_history(spark: SparkSession, tables: str, steps: int = 20) -> DataFrame:
    return RankIteration(lines(spark, tables)).history(steps)


def top_ranked_pages(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    g = lines(spark, tables)
    it = RankIteration(g)
    ranks, _ = it.converge()
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(k)
    indeg = graph_ops.in_degree(g)
    # At most k rows remain, so one ordered window is cheap.
    w = Window.orderBy(F.desc("rank"), F.asc("id"))
    return top.join(indeg, "id").select(
        F.row_number().over(w).cast("int").alias("rank_pos"), "id", "rank", "in_degree"
    )


def pagerank_personalized(spark: SparkSession, tables: str) -> DataFrame:
    """id, is_seed, rank of every node, with all teleport going to the seed pages."""
    seeds = read_table(spark, tables, "seed_pages").select(F.col("page").alias("id"))
    return SeededRanks(lines(spark, tables), seeds).fixed_point()


def saved_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines of the graph that an earlier rank run saved."""
    return adjacency.graph_lines(read_table(spark, tables, "saved_graph"))


def strongly_connected_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of pages that all reach one another, and where each lies around the largest."""
    return strongly_connected(lines(spark, tables))


def hubs_and_authorities(spark: SparkSession, tables: str) -> DataFrame:
    return hub_scores(lines(spark, tables))


def page_triangles(spark: SparkSession, tables: str) -> DataFrame:
    return triangle_counts(saved_lines(spark, tables))


def link_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of pages that link to each other far more than to the rest."""
    return communities(saved_lines(spark, tables))
