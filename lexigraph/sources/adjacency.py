"""Adjacency lines of the form ``id rank link link ...``.

Fields are runs of characters other than space, tab, LF, CR and FF.  A
line is valid with at least two fields where the second is a decimal
number; the first field is the node, the second its rank, the rest its
out-links in line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import VALID_RANK_LINE, is_decimal, whitespace_fields


def parse_rank_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``is_valid``, ``reason``, ``id``, ``rank`` and ``links`` to each line."""
    parsed = lines.withColumn("_f", whitespace_fields(value))
    n = F.size("_f")
    rank_text = F.get(F.col("_f"), 1)
    reason = (
        F.when(n == 0, F.lit("empty"))
        .when(n == 1, F.lit("no rank"))
        .when(~is_decimal(rank_text), F.lit("bad rank"))
        .otherwise(F.lit(None).cast("string"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("is_valid", F.col("reason").isNull())
        .withColumn("id", F.when(F.col("is_valid"), F.get(F.col("_f"), 0)))
        .withColumn("rank", F.when(F.col("is_valid"), rank_text.cast("double")))
        .withColumn(
            "links",
            F.when(F.col("is_valid"), F.slice(F.col("_f"), 3, F.greatest(n - 2, F.lit(0)))),
        )
        .drop("_f")
    )


def validate_rank_lines(lines: DataFrame) -> DataFrame:
    """Every line with its verdict: file_name, line_no, value, is_valid, reason."""
    return parse_rank_lines(lines).select("file_name", "line_no", "value", "is_valid", "reason")


def graph_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Valid adjacency lines: file_name, line_no, id, rank, links.

    Validity is one anchored match over the raw line, equivalent to the
    field-by-field checks of :func:`parse_rank_lines`; fields are then
    extracted once per kept line.
    """
    valid = lines.filter(F.col(value).rlike(VALID_RANK_LINE)).withColumn("_f", whitespace_fields(value))
    return valid.select(
        "file_name",
        "line_no",
        F.get(F.col("_f"), 0).alias("id"),
        F.get(F.col("_f"), 1).cast("double").alias("rank"),
        F.slice(F.col("_f"), 3, F.greatest(F.size("_f") - 2, F.lit(0))).alias("links"),
    )


def strict_graph_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and fail the job on the first malformed one.

    The error names the file and line number, the way a job that trusts its
    input would stop on a bad record.
    """
    parsed = parse_rank_lines(lines)
    message = F.concat(
        F.lit("malformed adjacency line: "), "file_name", F.lit(":"), F.col("line_no").cast("string"), F.lit(" ("), "reason", F.lit(")")
    )
    # The check is a filter, so it runs whichever columns the caller reads.
    checked = parsed.filter(F.when(F.col("is_valid"), True).otherwise(F.raise_error(message).cast("boolean")))
    return checked.select("file_name", "line_no", "id", "rank", "links")
