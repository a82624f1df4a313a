"""Line tables: rows that carry one line of a source file each.

A line is identified by its file and line number.  Loading a file twice
leaves exact copies of its rows, so every line-based job first keeps one
row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("file_name", "line_no")


def distinct_lines(lines: DataFrame, columns: Sequence[str] = ("value",), key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per line key, with the given payload columns.

    Copies of a line are equal in their payload, so distinct rows over key
    and payload are one row per key.  That is a hash aggregation without
    aggregate buffers: it dedups inside each map task first, then once per
    key after the shuffle, and keys hash evenly even when one file holds
    most rows.
    """
    wanted = list(key) + [c for c in columns if c not in key]
    return lines.select(*wanted).distinct()


def distinct_lines_with_copies(lines: DataFrame) -> DataFrame:
    """One row per text line, with its earliest load time and copy count."""
    return lines.groupBy(*LINE_KEY).agg(
        F.first("value").alias("value"),
        F.first("file_time").alias("file_time"),
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("copies"),
    )
