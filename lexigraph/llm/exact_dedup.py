"""Exact deduplication of texts, with frequent texts handled apart.

A frequent-items sketch (Misra-Gries counters, Spark's ``approx_top_k``)
finds the digests that many rows share.  Their exact group sizes and winners
are computed with partial aggregation and broadcast, at most
``FREQUENT`` rows, so copies of a frequent text are decided where they are.
All other digests are rare, and an ordinary shuffle brings each group
together.  Everything runs on built-in functions.

Defined cases: a null text counts as the empty text; of equal texts the row
with the largest id stays, null ids last; of rows that are equal in text and
id one stays; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.rows import free_name, numbered, without
from lexigraph.session import stage_table

# Digests decided by broadcast, and counters kept to find them.
FREQUENT = 1000
TRACKED = 16384


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, digest, keep_id, group_size, kept."""
    named = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    return _decide(numbered(named, "row", "digests")).drop("row")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    row, digest = free_name(docs, "row"), free_name(docs, "digest")
    rows = numbered(docs.withColumn(digest, text_digest(F.col(text_col))), row, "documents")
    decided = _decide(
        rows.select(F.col(id_col).alias("id"), F.col(digest).alias("digest"), F.col(row).alias("row"))
    )
    return without(rows, row, decided.where("not kept").select(F.col("row").alias(row))).drop(digest)


def _decide(rows: DataFrame) -> DataFrame:
    """Decide each row of (id, digest, row): adds keep_id, group_size, kept."""
    winner = F.max(F.struct("id", "row"))
    sketch = rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {TRACKED})").alias("top"))
    frequent = sketch.select(F.explode("top.item").alias("digest"))
    # The sketch only proposes digests; sizes and winners are counted exactly.
    verified = stage_table(
        rows.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), winner.alias("winner")),
        "frequent-texts",
    )
    common = rows.join(F.broadcast(verified), "digest")
    same = Window.partitionBy("digest")
    rare = (
        rows.join(F.broadcast(verified.select("digest")), "digest", "left_anti")
        .withColumn("group_size", F.count(F.lit(1)).over(same))
        .withColumn("winner", winner.over(same))
    )
    return common.unionByName(rare).select(
        "id",
        "digest",
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        "row",
    )
