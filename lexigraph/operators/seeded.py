"""PageRank as seen from a set of seed nodes.

The damped update's teleport term goes to the seeds alone, in equal shares.
Nodes that no path from a seed reaches have rank 0, so a limit on changes in
terms of the smallest rank, as the uniform ranking has, does not exist here.

Starting from the teleport terms, ranks only grow.  Let one block of updates add
D to them and the next one D'.  The update is linear with non-negative weights,
so if D' is at most q * D at every node, all later blocks together add at most
D' * q / (1 - q) to each: with q measured, this tells when every node is within a
relative error.  Far nodes that still gain at a growing rate are covered by a
second bound: a block passes on at most damping ** BLOCK of what it adds in
total, so the sum of all later changes is known as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.graph import DAMPING
from lexigraph.operators.iterate import BLOCK, NOISE, RankIteration
from lexigraph.session import stage_table


class SeededRanks(RankIteration):
    """Iterate the update over adjacency lines (id, rank, links) with teleport to ``seeds`` (id)."""

    def __init__(self, lines: DataFrame, seeds: DataFrame, damping: float = DAMPING, **layout: int):
        self.wanted = seeds.select("id").distinct()
        super().__init__(lines, damping, teleport=0.0, **layout)

    def _teleport_inflow(self) -> DataFrame:
        # Seeds that are no nodes of the graph are ignored.
        self.seeds = stage_table(self.nodes.select("id", "node").join(self.wanted, "id", "left_semi").select("node"), "seed-nodes")
        count = self.seeds.count()
        self.share = (1.0 - self.damping) / count if count else 0.0
        leaving = self.edges.join(self.seeds.withColumnRenamed("node", "src"), "src", "left_semi")
        return leaving.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(self.share) * F.sum("w")).alias("inflow"), F.max("dst_salts").alias("salts")
        )

    def _settled(self, first: DataFrame, second: DataFrame, third: DataFrame, rel_tol: float, abs_tol: float) -> bool:
        """Whether the inflow after three successive blocks is close enough to the fixed point."""
        joined = third.join(second.select("node", F.col("inflow").alias("b")), "node", "left").join(
            first.select("node", F.col("inflow").alias("a")), "node", "left"
        )
        b, a = F.coalesce("b", F.lit(0.0)), F.coalesce("a", F.lit(0.0))
        now, before = F.col("inflow") - b, b - a
        moved = now > NOISE * F.col("inflow")
        found = joined.agg(
            F.max(F.when(moved, F.when(before > 0, now / before).otherwise(1.0))).alias("ratio"),
            F.max(F.when(moved, now / F.col("inflow"))).alias("share"),
            F.sum(now).alias("total"),
        ).first()
        if found.ratio is None:
            return True
        kept = self.damping**BLOCK
        if self.damping * found.total * kept / (1 - kept) <= abs_tol:
            return True
        return found.ratio < 1 and found.share * found.ratio / (1 - found.ratio) <= rel_tol

    def fixed_point(self, rel_tol: float = 5e-7, abs_tol: float = 5e-16) -> DataFrame:
        """id, is_seed, rank for every node, each within ``rel_tol`` of its rank or ``abs_tol``."""
        blocks = [self.base]
        while len(blocks) < 3 or not self._settled(*blocks, rel_tol, abs_tol):
            inflow = blocks[-1]
            for _ in range(BLOCK):
                inflow = self.step(inflow)
            blocks = [*blocks[-2:], self._saved(inflow)]
        self.close()
        marked = self.nodes.select("id", "node").join(self.seeds.withColumn("is_seed", F.lit(True)), "node", "left")
        rank = F.when(F.col("is_seed"), self.share).otherwise(0.0) + F.lit(self.damping) * F.coalesce("inflow", F.lit(0.0))
        return marked.join(blocks[-1], "node", "left").select("id", F.coalesce("is_seed", F.lit(False)).alias("is_seed"), rank.alias("rank"))
