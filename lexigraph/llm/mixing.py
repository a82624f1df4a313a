"""Mixing text sources to target weights by capped water-filling.

Every source asks for its weight's share of the wanted total.  A source that
would have to repeat its documents more than ``max_epochs`` times is clamped
there, and what it cannot give is shared among the others by weight, until
no source is above its limit.  A source's target then becomes whole
repetitions of all its documents plus one more of some: documents fall into
slots by a seeded hash of their id, and slots are taken in order while they fit
into the remaining words; a few further passes fill the gap with later slots
that are small enough.  The choice depends only on seed and data, so reruns
agree, and a source is never sorted or gathered: slots are summed with partial
aggregation, however large the source is.

Defined cases: a null text has size 0; a null source is a source of its own,
last in order; a source without words has target 0; documents with equal ids
are taken alike; an empty table gives an empty result.  Everything runs on
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.rows import free_name
from lexigraph.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1 << 16
PASSES = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """source, weight: the weights in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, weight, source_size).

    Only two sums per round reach the driver; the water level rises until the
    set of clamped sources stays the same.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, before = 0.0, -1.0
    while level > before:
        above = F.col("weight") * F.lit(level) >= limit
        clamped, free = sources.agg(
            F.sum(F.when(above, limit).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))
        ).first()
        if not free:
            break
        before, level = level, max(level, (total - clamped) / free)
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies, taken.

    ``share`` is the wanted total relative to the size of all documents.
    """
    sized = stage_table(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            _slot(F.col(id_col), seed).alias("slot"),
        ),
        "document-sizes",
    )
    plan = _plan(sized, weights, share, max_epochs)
    plan = plan.select(F.col("source").alias("s"), "source_size", "target", F.struct("whole", "cut", "extra").alias("plan"))
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
    return joined.withColumn("copies", _copies("plan", F.col("slot"))).select(
        "id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, columns unchanged."""
    sized = docs.select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _slot(F.col(id_col), seed).alias("slot")
    )
    s, slot, copy = (free_name(docs, n) for n in ("mix_source", "mix_slot", "mix_copy"))
    plan = _plan(stage_table(sized, "document-sizes"), weights, share, max_epochs)
    plan = plan.select(F.col("source").alias(s), F.struct("whole", "cut", "extra").alias(slot))
    copies = _copies(slot, _slot(F.col(id_col), seed))
    repeated = docs.join(plan, F.col(source_col).eqNullSafe(F.col(s))).withColumn(
        copy, F.explode(F.array_repeat(F.lit(1), copies))
    )
    return repeated.select(*[repeated[f"`{c}`"] for c in docs.columns])


def _slot(id_: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_), F.lit(SLOTS)).cast("int")


def _copies(plan: str, slot: Column) -> Column:
    """How often a document in ``slot`` is taken under the struct column ``plan``."""
    more = (slot < F.col(f"{plan}.cut")) | F.array_contains(f"{plan}.extra", slot)
    return F.col(f"{plan}.whole") + more.cast("int")


def _plan(sized: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """source, source_size, target, whole (repetitions), cut and extra.

    Slots below ``cut`` and those in ``extra`` are taken once more.

    The plan is written, so the planner knows its size before it picks a join.
    """
    slots = stage_table(sized.groupBy("source", "slot").agg(F.sum("size").alias("size")), "slot-sizes")
    sources = slots.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = cycled_weights(sources, weights).withColumnRenamed("source", "s")
    sources = stage_table(
        sources.join(weighted, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "source-weights"
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    filled = water_fill(sources, share * total, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    filled = filled.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    joined = slots.withColumnRenamed("source", "s").join(filled, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    # At most SLOTS rows a source share a window.
    source = Window.partitionBy("source")
    so_far = source.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    joined = joined.withColumn("pass", F.lit(0)).withColumn("left", F.col("rest"))
    for number in range(1, PASSES + 1):
        # Slots without words fill no gap; taking them again would only repeat empty documents.
        fits = (F.col("pass") == 0) & (F.col("size") <= F.col("left")) & (F.col("left" if number == 1 else "size") > 0)
        # The first pass stops at the first slot that does not fit, so that it is a range of slots.
        counted = F.col("size") if number == 1 else F.when(fits, F.col("size")).otherwise(0)
        joined = joined.withColumn("reached", F.sum(counted).over(so_far))
        now = fits & (F.col("reached") <= F.col("left"))
        joined = joined.withColumn("pass", F.when(now, number).otherwise(F.col("pass")))
        joined = joined.withColumn("left", F.col("left") - F.sum(F.when(F.col("pass") == number, F.col("size")).otherwise(0)).over(source))
    return stage_table(
        joined.groupBy("source", "source_size", "target", "whole").agg(
            F.coalesce(F.max(F.when(F.col("pass") == 1, F.col("slot") + 1)), F.lit(0)).alias("cut"),
            F.collect_set(F.when(F.col("pass") > 1, F.col("slot"))).alias("extra"),
        ),
        "mixing-plan",
    )
