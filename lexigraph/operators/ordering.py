"""Global 1-based positions in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here rows are range-partitioned and sorted per task; each task's
rows get consecutive ids, and a table with one row per task (bounded by
the partition count) turns those ids into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.session import materialize


def with_global_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    The order must be total (no ties) for positions to be unique.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without a partition count, the adaptive planner may merge small ranges;
    # positions follow whatever partitions the sort ends up with.
    by_range = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    ranged = (
        by_range
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Pin the sorted layout so the per-task counts and the rows agree even if
    # a task is rerun.
    ranged = materialize(ranged)
    offsets = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_row").alias("_first"))
    offsets = offsets.withColumn(
        "_before",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    # One row per task: a size bound that does not grow with the data.
    placed = ranged.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")).drop(
        "_part", "_row", "_cnt", "_first", "_before"
    )
