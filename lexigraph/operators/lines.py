"""Reports on line tables: repeated loads and first lines of files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.sources.lines import LINE_KEY


def repeated_file_loads(lines: DataFrame, source: str) -> DataFrame:
    """Files with a line held by more than one row.

    source, file_name, lines (distinct line numbers), repeated_lines (those
    held more than once), extra_rows (rows beyond one per line).
    """
    per_line = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_rows") > 1, True)).alias("repeated_lines"),
        F.sum(F.col("_rows") - 1).alias("extra_rows"),
    )
    return per_file.filter(F.col("repeated_lines") > 0).select(
        F.lit(source).alias("source"), "file_name", "lines", "repeated_lines", "extra_rows"
    )


def file_first_lines(lines: DataFrame) -> DataFrame:
    """file_name, first_line_no, value: the lowest-numbered line of each file.

    A min over (line_no, value) structs picks it in one partial-then-final
    aggregation, with no window over whole files.
    """
    firsts = lines.groupBy("file_name").agg(F.min(F.struct("line_no", "value")).alias("_first"))
    return firsts.select("file_name", F.col("_first.line_no").alias("first_line_no"), F.col("_first.value").alias("value"))
