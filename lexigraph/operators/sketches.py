"""Approximate counts in bounded memory.

* Distinct words: a DataSketches HLL sketch per task, merged into one.
* Document frequency per term: one HLL sketch per term.  Sketches stay in
  their sparse (coupon list) form while a term is rare, so small counts are
  near exact and memory follows the data, not a fixed register array.
* Heavy words: one frequent-items sketch per task, merged into one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^16 registers give a relative standard
# error of about 0.4%; sketches stay small while a key has few values.
DISTINCT_LG_K = 16
PER_KEY_LG_K = 16


def approx_distinct(values: DataFrame, column: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row, the estimated number of distinct values of ``column``."""
    sketch = values.agg(F.hll_sketch_agg(F.col(column), lg_k).alias("s"))
    return sketch.select(F.hll_sketch_estimate("s").cast("double").alias("distinct"))


def approx_distinct_per_key(values: DataFrame, key: str, column: str, lg_k: int = PER_KEY_LG_K) -> DataFrame:
    """key, estimate: distinct values of ``column`` for each ``key``."""
    per_key = values.groupBy(key).agg(F.hll_sketch_agg(F.col(column), lg_k).alias("s"))
    return per_key.select(key, F.hll_sketch_estimate("s").cast("bigint").alias("estimate"))


def heavy_hitters(words: DataFrame, share: float, tolerance: float) -> DataFrame:
    """word, n_est for the words that make up at least ``share`` of all words.

    Every estimate is within ``tolerance`` of the true share.  A word just
    below ``share`` may be reported, none that misses it by two tolerances.
    """
    total = words.agg(F.count(F.lit(1))).scalar()
    # The sketch errs by at most 3.5 / tracked of all words.
    tracked = 1 << math.ceil(math.log2(3.5 / tolerance))
    most = math.ceil(1 / (share - 2 * tolerance))
    top = words.agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top")).select(F.inline("top"))
    return top.select(F.col("item").alias("word"), F.col("count").alias("n_est")).filter(
        F.col("n_est") >= F.lit(share - tolerance) * total
    )
