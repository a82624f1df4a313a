"""Hub and authority scores of linked pages.

A page's authority is the sum of the hub scores of the links into it, and its hub
score the sum of the authorities that its links point at.  Scaling all scores
by the same factor commutes with both sums, so scores are scaled only where a
block of rounds ends, which keeps them in range, and once more for the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.graph import link_targets, node_ids
from lexigraph.session import stage_table

ROUNDS = 20
# Rounds that run as one job.
BLOCK = 4


def _scaled(scores: DataFrame) -> DataFrame:
    """Scores of length 1, written once."""
    scores = stage_table(scores, "scores")
    length = scores.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0]
    return scores.select("id", (F.col("score") / F.lit(length or 1.0)).alias("score"))


def _passed(links: DataFrame, scores: DataFrame, giver: str, taker: str) -> DataFrame:
    """What each ``taker`` gets over its links from the scores of the ``giver`` ends."""
    joined = links.join(scores.withColumnRenamed("id", giver), giver)
    return joined.groupBy(F.col(taker).alias("id")).agg(F.sum(F.col("n") * F.col("score")).alias("score"))


def hubs_and_authorities(lines: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """id, hub, authority of every node of adjacency lines (id, links) after ``rounds`` rounds from equal hub scores."""
    nodes = stage_table(node_ids(lines), "nodes")
    counted = link_targets(lines, F.col("id").alias("src")).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("n"))
    links = stage_table(counted, "link-counts")
    hubs = links.select(F.col("src").alias("id")).distinct().withColumn("score", F.lit(1.0))
    for number in range(1, rounds + 1):
        authorities = _passed(links, hubs, "src", "dst")
        if number == rounds:
            authorities = _scaled(authorities)
        hubs = _passed(links, authorities, "dst", "src")
        if number % BLOCK == 0 or number == rounds:
            hubs = _scaled(hubs)
    named = nodes.join(hubs.withColumnRenamed("score", "hub"), "id", "left").join(authorities.withColumnRenamed("score", "authority"), "id", "left")
    return named.select("id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("hub", "authority")])
