"""Repeated damped PageRank updates over a graph that stays in place.

After the first update (taken straight from the adjacency lines, each line
sending its own rank), every node has one rank and its links are those of
all its lines.  The update is

    r'(v) = damping * sum over link occurrences u -> v of r(u) / k(u) + c

with k(u) the link count of u and c the teleport term.  Every rank has the
form r(v) = c + damping * inflow(v), so the iteration carries only the
sparse inflow table (nodes that receive links):

    inflow'(v) = c * W(v) + damping * sum over u -> v of w(u, v) * inflow(u)

where w(u, v) is the share of u's links that point at v and W(v) the sum of
w over all u; the first term is computed once.

Layout for scale: edges are written once, bucketed by source and salt.  A
source has one salt for every ``LINKS_PER_SALT`` links, so the edges of a hub
lie in many buckets and its inflow row is repeated once per salt; without hubs
the salt is left out, and sums stay where they are for the next update.  Between
updates nodes go by number, as ids may be long.  The number
of salts travels with the edges' targets, so an update reads the inflow once:
the plan of a chain of updates grows by the same few steps with each.  Blocks
of updates run as one job; each block's result is written to the shared
checkpoint folder, which cuts lineage and survives lost executors.

The fixed point does not need every node in every update: there, nodes pass on
only what they have gained since they last did, and wait while that is little.
The edges hold one more row per node, from it to itself with share 0, which
carries the node's own values through such an update.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lexigraph.operators.graph import DAMPING, TELEPORT, line_inflow, link_targets, merged_links
from lexigraph.session import scratch_path, shuffle_partitions, stage_table

LINKS_PER_SALT = 10_000
# Updates that run as one job.
BLOCK = 8
# Nodes wait while they hold less than this part of what a node holds on average.
WAIT = 0.3
# Relative change of a sum that rounding alone may cause.
NOISE = 1e-12


class RankIteration:
    """Iterate the damped update from adjacency lines (id, rank, links)."""

    def __init__(
        self,
        lines: DataFrame,
        damping: float = DAMPING,
        teleport: float | None = TELEPORT,
        partitions: int | None = None,
        links_per_salt: int = LINKS_PER_SALT,
    ):
        self.damping = damping
        self.spark = lines.sparkSession
        self.partitions = partitions or shuffle_partitions(self.spark)
        self.lines = stage_table(lines.select("id", "rank", "links"), "graph-lines")
        own = self.lines.select("id", F.size("links").alias("k"), "rank")
        seen = link_targets(self.lines).select(
            F.col("dst").alias("id"), F.lit(0).alias("k"), F.lit(None).cast("double").alias("rank")
        )
        nodes = own.unionByName(seen).groupBy("id").agg(F.sum("k").alias("k"), F.sum("rank").alias("rank0"))
        salts = F.greatest(F.lit(1), F.ceil(F.col("k") / links_per_salt)).cast("int")
        numbered = nodes.withColumns({"salts": salts, "node": F.monotonically_increasing_id()})
        self.nodes = stage_table(numbered, "graph-nodes")
        self.node_count, most = self.nodes.agg(F.count(F.lit(1)), F.max("salts")).first()
        self.keys = ["src", "salt"] if (most or 1) > 1 else ["src"]
        if teleport is None:
            self.constant = (1.0 - damping) / self.node_count if self.node_count else 0.0
        else:
            self.constant = (1.0 - damping) * teleport
        self._table = f"lexigraph_edges_{uuid.uuid4().hex}"
        self.passages = self._write_edges()
        self.edges = self.passages.where("w > 0")

    @cached_property
    def base(self) -> DataFrame:
        return stage_table(self._teleport_inflow(), "teleport-inflow")

    def _teleport_inflow(self) -> DataFrame:
        """Inflow from ranks that hold their teleport term only."""
        return self.edges.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(self.constant) * F.sum("w")).alias("inflow"), F.max("dst_salts").alias("salts")
        )

    def _write_edges(self) -> DataFrame:
        """src, salt, dst, w, dst_salts: distinct edges with their share of the source's links, and each node's row to itself."""
        links = link_targets(self.lines, F.col("id").alias("src"))
        edges = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
        sources = self.nodes.where("k > 0").select(F.col("id").alias("src"), F.col("node").alias("from"), "k", "salts")
        targets = self.nodes.select(F.col("id").alias("dst"), F.col("node").alias("to"), F.col("salts").alias("dst_salts"))
        weighted = edges.join(sources, "src").join(targets, "dst").select(
            F.col("from").alias("src"),
            F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int").alias("salt"),
            F.col("to").alias("dst"),
            (F.col("links") / F.col("k")).alias("w"),
            "dst_salts",
        )
        own = self.nodes.select(
            F.col("node").alias("src"), F.lit(0).alias("salt"), F.col("node").alias("dst"), F.lit(0.0).alias("w"), F.col("salts").alias("dst_salts")
        )
        (
            weighted.unionByName(own).repartition(self.partitions, *self.keys)
            .write.bucketBy(self.partitions, *self.keys)
            .option("path", scratch_path(self.spark, "edges"))
            .saveAsTable(self._table)
        )
        return self.spark.table(self._table)

    def close(self) -> None:
        """Drop the catalog entry of the edges; nothing that was returned reads them."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def _salted(self, rows: DataFrame, *values: str) -> DataFrame:
        """``values`` of ``rows`` (node, salts, ...) for every bucket that holds edges of their node."""
        src = F.col("node").alias("src")
        if self.keys == ["src"]:
            return rows.select(src, *values)
        return rows.select(src, *values, F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))

    # -- inflow is (node, inflow, salts) over nodes that receive links -----------

    def first_inflow(self) -> DataFrame:
        """Inflow of the first update, one share per line."""
        return line_inflow(self.lines).join(self.nodes.select("id", "node", "salts"), "id").drop("id")

    def step(self, inflow: DataFrame) -> DataFrame:
        """The next inflow (lazy)."""
        # Hash the node-sized inflow and stream the edges past it: the edge
        # table is neither sorted nor shuffled.
        moved = self.edges.join(self._salted(inflow, "inflow").hint("shuffle_hash"), self.keys).select(
            F.col("dst").alias("node"),
            (F.lit(self.damping) * F.col("w") * F.col("inflow")).alias("inflow"),
            F.col("dst_salts").alias("salts"),
        )
        return self.base.unionByName(moved).groupBy("node").agg(F.sum("inflow").alias("inflow"), F.max("salts").alias("salts"))

    def ranks(self, inflow: DataFrame) -> DataFrame:
        """id, rank for every node from an inflow table."""
        return self.nodes.select("id", "node").join(inflow, "node", "left").select("id", self._rank(F.col("inflow")).alias("rank"))

    def _rank(self, inflow):
        return F.lit(self.constant) + F.lit(self.damping) * F.coalesce(inflow, F.lit(0.0))

    def _saved(self, inflow: DataFrame) -> DataFrame:
        return stage_table(inflow, "inflow")

    def _changes(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """change: how far one update moved each node that receives links.

        Sums of doubles differ in their last digits with the order of their
        terms, which on a hub may be more than any fixed limit, so changes
        below ``NOISE`` of a node's own inflow count as none.
        """
        old = before.select("node", F.col("inflow").alias("old"))
        new, old_inflow = F.coalesce("inflow", F.lit(0.0)), F.coalesce("old", F.lit(0.0))
        moved = F.abs(new - old_inflow)
        seen = F.when(moved > NOISE * F.greatest(F.abs(new), F.abs(old_inflow)), moved).otherwise(0.0)
        return after.join(old, "node", "full").select((F.lit(self.damping) * seen).alias("change"))

    def run_steps(self, steps: int) -> DataFrame:
        """id, rank after exactly ``steps`` updates, the first from the lines."""
        inflow = self.first_inflow()
        for number in range(2, steps + 1):
            inflow = self.step(inflow)
            if number % BLOCK == 0:
                inflow = self._saved(inflow)
        return self._finish(inflow)

    def _finish(self, inflow: DataFrame) -> DataFrame:
        ranks = self.ranks(self._saved(inflow))
        self.close()
        return ranks

    def _next_ranks(self, held: DataFrame) -> DataFrame:
        """One update of ``held`` (node, rank, salts), with the ranks before it as ``old``.

        A node's own row brings its teleport term and its old rank, so that old and
        new ranks meet where the shares are summed, without a join.
        """
        shares = self.edges.join(self._salted(held, "rank").hint("shuffle_hash"), self.keys).select(
            F.col("dst").alias("node"),
            (F.lit(self.damping) * F.col("w") * F.col("rank")).alias("rank"),
            F.lit(0.0).alias("old"),
            F.col("dst_salts").alias("salts"),
        )
        own = held.select("node", F.lit(self.constant).alias("rank"), F.col("rank").alias("old"), "salts")
        sums = [F.sum("rank").alias("rank"), F.sum("old").alias("old"), F.max("salts").alias("salts")]
        return shares.unionByName(own).groupBy("node").agg(*sums)

    def history(self, steps: int) -> DataFrame:
        """step, total_rank, l1_change for steps 1..``steps``."""
        first = self.first_inflow().select("node", "inflow")
        held = self.nodes.join(first, "node", "left").select(
            "node", self._rank(F.col("inflow")).alias("rank"), F.coalesce("rank0", F.lit(0.0)).alias("old"), "salts"
        )
        sums = F.sum("rank").alias("total"), F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change")
        rows = []
        for number in range(1, steps + 1):
            if not self.node_count:
                rows.append((number, 0.0, 0.0))
                continue
            # Summed while the ranks are written, so that the old ones need not be.
            seen = Observation()
            held = self._next_ranks(stage_table(held.observe(seen, *sums).drop("old"), "ranks"))
            rows.append((number, seen.get["total"], seen.get["change"]))
        self.close()
        # One row per step: a handful of numbers computed by the cluster.
        return self.spark.createDataFrame(rows, "step int, total_rank double, l1_change double")

    def _pass_on(self, held: DataFrame, least: float) -> DataFrame:
        """One update of ``held`` (node, rank, rest, salts): rests above ``least`` join their node's rank and go down its links."""
        goes = F.abs("rest") > least
        salted = self._salted(held, "rank", "rest")
        own = F.col("w") == 0
        moved = self.passages.join(salted.hint("shuffle_hash"), self.keys).where(own | goes).select(
            F.col("dst").alias("node"),
            F.when(own, F.col("rank") + F.when(goes, F.col("rest")).otherwise(0.0)).otherwise(0.0).alias("rank"),
            F.when(~own, F.lit(self.damping) * F.col("w") * F.col("rest")).when(goes, 0.0).otherwise(F.col("rest")).alias("rest"),
            F.col("dst_salts").alias("salts"),
        )
        return self._summed(moved)

    @staticmethod
    def _summed(parts: DataFrame) -> DataFrame:
        return parts.groupBy("node").agg(F.sum("rank").alias("rank"), F.sum("rest").alias("rest"), F.max("salts").alias("salts"))

    def _balanced(self, held: DataFrame) -> tuple[DataFrame, float, float]:
        """``held`` with all ranks scaled so that the rests cancel out, if that makes them smaller; their mean and greatest size."""

        def sizes(df: DataFrame) -> tuple:
            return df.agg(F.avg(F.abs("rest")), F.max(F.abs("rest")), F.avg("rest")).first()

        mean, most, surplus = sizes(held)
        if most is None or surplus >= self.constant:
            return held, mean or 0.0, most or 0.0
        # Ranks (1 + s) * r leave the rests (1 + s) * rest - s * c, whose sum is 0 for this s.
        s = surplus / (self.constant - surplus)
        scaled = held.withColumns({"rank": F.col("rank") * (1 + s), "rest": F.col("rest") * (1 + s) - s * self.constant})
        scaled_mean, scaled_most, _ = sizes(scaled)
        return (scaled, scaled_mean, scaled_most) if scaled_mean < mean else (held, mean, most)

    def converge(self, rel_tol: float = 5e-7) -> tuple[DataFrame, int]:
        """id, rank at the fixed point, and the number of updates taken.

        A node's rest is what one more update would add to its rank.  The update
        is linear with non-negative weights, and passing on the teleport term c
        from every node gives the ranks themselves.  So if no rest is larger than
        e * c, all of them together move no node by more than e times its rank,
        whatever the size of the graph.
        """
        limit = rel_tol * self.constant
        held = self.nodes.select("node", F.lit(0.0).alias("rank"), F.lit(self.constant).alias("rest"), "salts")
        number, mean, most = 0, self.constant, self.constant
        while most > limit:
            least = max(limit, WAIT * mean)
            goes = F.abs("rest") > least
            passed = held.where(goes).withColumn("rank", F.lit(0.0))
            for _ in range(BLOCK):
                passed = self._pass_on(passed, least)
            waiting = held.withColumn("rest", F.when(goes, 0.0).otherwise(F.col("rest")))
            held, mean, most = self._balanced(stage_table(self._summed(waiting.unionByName(passed)), "held-ranks"))
            number += BLOCK
        self.close()
        ranks = held.select("node", (F.col("rank") + F.col("rest")).alias("rank"))
        return self.nodes.select("id", "node").join(ranks, "node").select("id", "rank"), number

    def with_links(self, ranks: DataFrame) -> DataFrame:
        """id, rank, links for every node."""
        links = merged_links(self.lines)
        return ranks.join(links, "id", "left").select(
            "id", "rank", F.coalesce("links", F.array().cast("array<string>")).alias("links")
        )
