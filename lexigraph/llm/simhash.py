"""SimHash near-deduplication over deletion-variant signatures.

A text's 64-bit fingerprint is the bitwise majority of its word shingles'
hashes.  Two fingerprints are linked when they differ in at most four bits.
Four differing bits over three segments leave one segment with at most one,
so that segment of both is equal once the right single bit is masked out.
Every fingerprint is therefore indexed under its 64 one-wildcard segment
variants, an equality join finds partners, and the join itself verifies the
full distance.  Each linked pair is accepted from one variant only.

Equal fingerprints are collapsed before the join, so a group of copies costs
one entry, and linked fingerprints are joined into groups as components.

Defined cases: a text without words, empty or null, has fingerprint zero and
is linked like any other; the smallest id of a group stays, null ids last; of
rows with equal ids one stays; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexigraph.llm.rows import free_name, numbered, without
from lexigraph.operators.components import connected_components
from lexigraph.session import stage_table

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Shingles hashed at a time, which bounds the memory a long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The majority bits of the XXH64 hashes of all shingles, repeats included.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; fewer words than a shingle form one shingle.
    """
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(parts))
    starts, ends = starts[: len(parts) - size + 1], ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), BLOCK):
        cut = [joined[a:b] for a, b in zip(starts[i : i + BLOCK].tolist(), ends[i : i + BLOCK].tolist())]
        hashes = np.fromiter(map(xxh64_intdigest, cut, repeat(SEED)), np.uint64, len(cut))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of ``text`` as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: id, simhash, component_id, kept."""
    hashed = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), words).alias("simhash"))
    return _decide(numbered(hashed, "row", "fingerprints"), max_bits).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, columns unchanged."""
    row, mark = free_name(docs, "row"), free_name(docs, "simhash")
    rows = numbered(docs.withColumn(mark, simhash(F.col(text_col), words)), row, "documents")
    decided = _decide(
        rows.select(F.col(id_col).alias("id"), F.col(mark).alias("simhash"), F.col(row).alias("row")), max_bits
    )
    return without(rows, row, decided.where("not kept").select(F.col("row").alias(row))).drop(mark)


def _decide(rows: DataFrame, max_bits: int) -> DataFrame:
    """Decide each row of (id, simhash, row): adds component_id and kept."""
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    distinct = stage_table(
        rows.groupBy("simhash").agg(first, F.count(F.lit(1)).alias("copies")), "distinct-fingerprints"
    )
    roots = connected_components(linked_fingerprints(distinct.select("simhash"), max_bits))
    linked = distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash")
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    linked = linked.select("simhash", "root").join(firsts, "root").select("simhash", "first")
    copied = distinct.where("copies > 1").join(linked, "simhash", "left_anti").select("simhash", "first")
    # Only documents with a partner need a group looked up.
    groups = stage_table(linked.unionByName(copied), "fingerprint-groups")
    return rows.join(groups, "simhash", "left").select(
        "id",
        "simhash",
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("first").isNull() | (F.col("row") == F.col("first.row"))).alias("kept"),
        "row",
    )


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """a, b: the pairs of distinct ``simhash`` values with at most ``max_bits`` differing bits."""
    if max_bits // len(SEGMENTS) > 1:
        raise ValueError(f"{len(SEGMENTS)} segments cover at most {2 * len(SEGMENTS) - 1} differing bits")
    masks = [_signed(((1 << width) - 1) << low) for low, width in SEGMENTS]
    lows = [low for low, _ in SEGMENTS]
    wildcards = F.array(
        *[F.lit(_signed(_unsigned(masks[s]) & ~(1 << bit))) for s, (low, width) in enumerate(SEGMENTS) for bit in range(low, low + width)]
    )
    variants = distinct.select(
        "simhash", F.posexplode(F.transform(wildcards, lambda m: F.col("simhash").bitwiseAND(m))).alias("bit", "key")
    )
    left = variants.select("bit", "key", F.col("simhash").alias("a"))
    right = variants.select("bit", "key", F.col("simhash").alias("b"))
    # The variant that speaks for a pair: in the first segment with at most
    # one differing bit, that bit, or the lowest one if the segments are equal.
    differing = "(a ^ b)"
    speaks = "CASE " + " ".join(
        f"WHEN bit_count({differing} & {mask}L) <= 1 THEN bit = "
        f"if({differing} & {mask}L = 0, {low}, bit_count(({differing} & {mask}L) - 1))"
        for mask, low in zip(masks, lows)
    ) + " END"
    close = F.expr(f"a < b AND bit_count({differing}) <= {max_bits} AND {speaks}")
    # The planner takes the variants to be as few as the fingerprints and would send them all to every task.
    return left.join(right.hint("merge"), ["bit", "key"]).where(close).select("a", "b")


def _unsigned(value: int) -> int:
    return value & ((1 << 64) - 1)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
