"""Queries over the ``text_lines`` table: lines of free-text files.

Each function takes the session and the folder holding the tables and
returns a DataFrame.  Copies of a line (same file and line number) count
once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import lines as line_ops
from lexigraph.operators import phrases, sketches, words
from lexigraph.session import read_table, scratch_path
from lexigraph.sources.lines import distinct_lines, distinct_lines_with_copies
from lexigraph.sources.tables import write_table

# Heavy words make up at least this share of all words; estimates are off by
# less than a twentieth of it.
HEAVY_SHARE = 0.001
HEAVY_TOLERANCE = 0.00005


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct line: file_name, line_no, value."""
    return distinct_lines(read_table(spark, tables, "text_lines"))


def space_tokenize(spark: SparkSession, tables: str) -> DataFrame:
    return words.space_tokenize(text_lines(spark, tables))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    return words.word_count(text_lines(spark, tables))


def sorted_output(spark: SparkSession, tables: str) -> DataFrame:
    return words.sorted_word_counts(word_count(spark, tables))


def top_words(spark: SparkSession, tables: str) -> DataFrame:
    return words.top_words(word_count(spark, tables), 100)


def word_count_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return words.word_count_by_group(text_lines(spark, tables), "file_name")


def word_count_folded(spark: SparkSession, tables: str) -> DataFrame:
    return words.folded_word_count(text_lines(spark, tables))


def distinct_text_lines(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """One row per line with its copy count, written as a table and returned."""
    lines = distinct_lines_with_copies(read_table(spark, tables, "text_lines")).select(
        "file_name", "line_no", "value", "file_time", "loaded_at", "copies"
    )
    return write_table(lines, output or scratch_path(spark, "distinct-lines"))


def repeated_file_loads(spark: SparkSession, tables: str) -> DataFrame:
    text = line_ops.repeated_file_loads(read_table(spark, tables, "text_lines"), "text_lines")
    corpus = line_ops.repeated_file_loads(read_table(spark, tables, "corpus_lines"), "corpus_lines")
    return text.unionByName(corpus)


def file_first_lines(spark: SparkSession, tables: str) -> DataFrame:
    return line_ops.file_first_lines(read_table(spark, tables, "text_lines"))


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    toks = text_lines(spark, tables).select(F.explode(words.space_words_col()).alias("word"))
    return sketches.approx_distinct(toks, "word").withColumnRenamed("distinct", "distinct_words")


def approx_heavy_words(spark: SparkSession, tables: str) -> DataFrame:
    toks = text_lines(spark, tables).select(F.explode(words.space_words_col()).alias("word"))
    return sketches.heavy_hitters(toks, HEAVY_SHARE, HEAVY_TOLERANCE)


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Set expressions, templates and boilerplate: phrases of any length with ten places or more."""
    return phrases.frequent_phrases(text_lines(spark, tables))
