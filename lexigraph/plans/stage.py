"""Queries over ``stage_lines``: saved first-stage TF-IDF outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph.operators import stagestats
from lexigraph.session import read_table, scratch_path
from lexigraph.sources import stage as stage_src
from lexigraph.sources.tables import write_table


def stage_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stage_lines")


def term_stats_scan(spark: SparkSession, tables: str) -> DataFrame:
    return stage_src.parse_stage_lines(stage_lines(spark, tables))


def validate_stage_lines(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Lines later stages would drop, written as a quarantine table and returned."""
    report = stage_src.rejected_stage_lines(stage_lines(spark, tables))
    return write_table(report, output or scratch_path(spark, "stage-quarantine"))


def source_file_filter(spark: SparkSession, tables: str) -> DataFrame:
    return stage_src.source_file_filter(stage_lines(spark, tables)).select("dir", "file_name", "line_no", "value")


def term_stats_join(spark: SparkSession, tables: str) -> DataFrame:
    return stagestats.term_stats_join(term_stats_scan(spark, tables))


def tfidf_lines_from_saved_stats(spark: SparkSession, tables: str) -> DataFrame:
    return stagestats.saved_lines(term_stats_join(spark, tables))
