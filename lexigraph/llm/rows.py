"""Row handling shared by the operators that decide which rows stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.session import stage_table


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def numbered(df: DataFrame, row: str, label: str) -> DataFrame:
    """``df`` written once with a unique number per row in the column ``row``.

    The numbers are stored, so they stay the same when a task is run again,
    and tell repeated rows apart that are equal in every other column.
    """
    return stage_table(df.withColumn(row, F.monotonically_increasing_id()), label)


def without(rows: DataFrame, row: str, lost: DataFrame) -> DataFrame:
    """The rows of :func:`numbered` whose number is not in ``lost``.

    ``lost`` is written first, so the planner knows its size and moves the
    rows only when the list is too long to send to every task.
    """
    return rows.join(stage_table(lost, "lost-rows"), row, "left_anti").drop(row)


def hashed_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of ``df``, chosen by a hash of ``key``.

    Rows are thinned before they are ranked, so what all tasks together send
    stays about as small however many tasks there are.
    """
    rate = min(1.0, 2 * most / max(1, df.count()))
    h = F.xxhash64(key)
    return df.where(F.pmod(h, F.lit(1 << 40)) < int(rate * (1 << 40))).orderBy(h).limit(most)
