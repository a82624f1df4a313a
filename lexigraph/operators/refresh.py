"""Brings page ranks up to date after links have changed.

Old ranks r solve the update F(r) = c + damping * W r of the old graph.  On the
changed graph they miss by e = F(r) - r, which differs from zero only around the
changed lines (and where the old run had not settled).  The correction x that
makes r + x a fixed point solves x = e + damping * W x, so it is iterated from e
and spreads along links from there, while all other pages are left alone.

Corrections below ``FAINT`` of the teleport term c, the smallest rank a page can
have, are dropped after each update.  As every rank is the sum of what c sends
along all paths, dropping so little everywhere and always moves no rank by more
than that share of itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.iterate import BLOCK, RankIteration
from lexigraph.session import stage_table

FAINT = 1e-7


def newest_changes(changes: DataFrame) -> DataFrame:
    """page, links: the latest change of each page, ties by the higher change_id; null links remove its lines."""
    newest = changes.groupBy("page").agg(F.max_by("links", F.struct("changed_at", "change_id")).alias("links"))
    return newest.select("page", F.filter("links", lambda link: link.isNotNull()).alias("links"))


def changed_lines(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """id, rank, links after ``changes`` (page, links): one new line in place of all lines of a changed page."""
    kept = lines.join(changes.select(F.col("page").alias("id")), "id", "left_anti").select("id", "rank", "links")
    new = changes.where("links is not null").select(F.col("page").alias("id"), F.lit(None).cast("double").alias("rank"), "links")
    return kept.unionByName(new)


class RankRefresh(RankIteration):
    """Correct the ranks that ``old`` (id, old_rank) gives for the changed adjacency lines (id, rank, links)."""

    def __init__(self, lines: DataFrame, old: DataFrame, **settings):
        self.old = old
        super().__init__(lines, **settings)

    def _teleport_inflow(self) -> DataFrame:
        """What the old ranks miss, in the form that :meth:`step` adds to the corrections it passes on."""
        known = self.nodes.select("id", "node", "salts").join(self.old, "id", "left")
        self.start = stage_table(known.withColumn("rank", F.coalesce("old_rank", F.lit(self.constant))), "old-ranks")
        salted = self._salted(self.start, "rank")
        inflow = self.edges.join(salted.hint("shuffle_hash"), self.keys).groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("w") * F.col("rank")).alias("inflow"))
        missed = F.lit(self.constant) + F.lit(self.damping) * F.coalesce("inflow", F.lit(0.0)) - F.col("rank")
        return self._clear(self.start.join(inflow, "node", "left").select("node", missed.alias("inflow"), "salts"))

    def _clear(self, corrections: DataFrame) -> DataFrame:
        return corrections.where(F.abs("inflow") > FAINT * self.constant)

    def refreshed(self, rel_tol: float = 5e-7) -> DataFrame:
        """id, rank, old_rank and moved (whether a correction reached the node) for every node."""
        limit = self.damping * rel_tol * self.constant
        correction, change = self.base, None
        while change is None or change > limit:
            for _ in range(BLOCK - 1):
                correction = self._clear(self.step(correction))
            before = self._saved(correction)
            correction = self._saved(self._clear(self.step(before)))
            change = self._changes(before, correction).agg(F.max("change")).first()[0] or 0.0
        self.close()
        return self.start.join(correction.select("node", "inflow"), "node", "left").select(
            "id", (F.col("rank") + F.coalesce("inflow", F.lit(0.0))).alias("rank"), "old_rank", F.col("inflow").isNotNull().alias("moved")
        )
