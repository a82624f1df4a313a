"""Latent topics: the strongest directions of a document-term matrix.

The matrix is never held in one place.  A random set of directions, a few more
than there are topics, is multiplied by the matrix and its transpose in turn, each
time as one join and one aggregation, which pulls it towards the strongest
directions.  In between, the directions are put at right angles with the help of
their inner products, a table of fixed size that the driver solves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.session import stage_table

TOPICS = 20
# Directions beyond the topics, and multiplications by matrix and transpose.
SPARE, ROUNDS = 12, 4
# Inner products below this share of the largest count as none.
TINY = 1e-12


def _multiplied(entries: DataFrame, vectors: DataFrame, by: str, to: str, width: int) -> DataFrame:
    """``to``, v: sums of score * v over the entries, with the vectors (``by``, v) of the other side."""
    sums = [F.sum(F.col("score") * F.get("v", F.lit(i))).alias(f"v{i}") for i in range(width)]
    return entries.join(vectors, by).groupBy(to).agg(*sums).select(to, F.array(*[f"v{i}" for i in range(width)]).alias("v"))


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _inner_products(vectors: DataFrame, width: int) -> np.ndarray:
    """The sum of v v' over all rows."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _rows(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("v").mapInArrow(summed, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.orderBy("cell").toArrow()["value"].to_numpy()
    return found.reshape(width, width) if len(found) else np.zeros((width, width))


def _mixed(vectors: DataFrame, key: str, matrix: np.ndarray) -> DataFrame:
    """Every v multiplied by a small matrix."""

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(1), matrix.shape[0]) @ matrix
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], [key, "v"])

    return vectors.select(key, "v").mapInArrow(mix, f"{key} string, v array<double>")


def _strongest(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors of inner products, without those that are none."""
    values, axes = np.linalg.eigh(products)
    kept = np.flatnonzero(values > TINY * max(values.max(), 0))[::-1]
    return values[kept], axes[:, kept]


def _right_angled(vectors: DataFrame, key: str, width: int) -> tuple[DataFrame, int]:
    """Orthonormal directions that span the same space, and their number.  The second pass mends the rounding of the first."""
    for _ in range(2):
        values, axes = _strongest(_inner_products(vectors, width))
        vectors, width = stage_table(_mixed(vectors, key, axes / np.sqrt(values)), "directions"), len(values)
        if not width:
            break
    return vectors, width


def latent_topics(scores: DataFrame, topics: int = TOPICS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Topics and documents of a matrix given as (doc_id, term, score).

    Topics have topic (from 1, strongest first), term, weight and strength, with
    a row for every term; documents have doc_id, topic and weight.
    """
    scores = stage_table(scores.select("doc_id", "term", "score"), "topic-scores")
    entries, width = scores.where("score != 0"), topics + SPARE
    random = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.xxhash64("term", i + seed * width) / F.lit(2.0**63))
    vectors = entries.select("term").distinct().select("term", random.alias("v"))
    for _ in range(ROUNDS):
        documents = _multiplied(entries, vectors, "term", "doc_id", width)
        back = stage_table(_multiplied(entries, documents, "doc_id", "term", width), "directions")
        vectors, width = _right_angled(back, "term", width)
        if not width:
            break
    if not width:
        none = scores.limit(0)
        return none.selectExpr("0 topic", "term", "score weight", "score strength"), none.selectExpr("doc_id", "0 topic", "score weight")
    documents = stage_table(_multiplied(entries, vectors, "term", "doc_id", width), "document-weights")
    values, axes = _strongest(_inner_products(documents, width))
    values, axes = values[:topics], axes[:, :topics]
    strengths = F.array(*[F.lit(float(s)) for s in np.sqrt(values)])
    zeros = F.array_repeat(F.lit(0.0), len(values))
    all_terms = scores.select("term").distinct().join(_mixed(vectors, "term", axes), "term", "left")
    weights = all_terms.select("term", F.posexplode(F.coalesce("v", zeros)).alias("at", "weight"))
    shares = _mixed(documents, "doc_id", axes).select("doc_id", F.posexplode("v").alias("at", "weight"))
    return (
        weights.select((F.col("at") + 1).alias("topic"), "term", "weight", F.get(strengths, F.col("at")).alias("strength")),
        shares.select("doc_id", (F.col("at") + 1).alias("topic"), "weight"),
    )
