"""Corpus lines of the form ``doc_id<TAB>content``.

A line is trimmed of every character up to U+0020 at both ends and split at
tabs.  It is a document when it has at least two fields; the id and the
text are the first two fields, trimmed again.  Later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import ctrl_trim


def parse_corpus_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``is_valid``, ``reason``, ``doc_id`` and ``text`` to each line."""
    trimmed = ctrl_trim(value)
    fields = F.split(trimmed, "\t", -1)
    valid = F.size(fields) >= 2
    return (
        lines.withColumn("_fields", fields)
        .withColumn("is_valid", F.size("_fields") >= 2)
        .withColumn(
            "reason",
            F.when(valid, F.lit(None).cast("string"))
            .when(trimmed == "", F.lit("empty"))
            .otherwise(F.lit("one field")),
        )
        .withColumn("doc_id", F.when(F.col("is_valid"), ctrl_trim(F.get(F.col("_fields"), 0))))
        .withColumn("text", F.when(F.col("is_valid"), ctrl_trim(F.get(F.col("_fields"), 1))))
        .drop("_fields")
    )


def validate_corpus_lines(lines: DataFrame) -> DataFrame:
    """Every line with its verdict: file_name, line_no, value, is_valid, reason."""
    return parse_corpus_lines(lines).select("file_name", "line_no", "value", "is_valid", "reason")


def corpus_documents(lines: DataFrame) -> DataFrame:
    """The valid lines as documents: file_name, line_no, doc_id, text."""
    return parse_corpus_lines(lines).filter("is_valid").select("file_name", "line_no", "doc_id", "text")
