"""Queries over ``file_status``: a recursive listing of a storage tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph.operators import storage as storage_ops
from lexigraph.session import read_table, scratch_path
from lexigraph.sources.tables import write_table


def file_status(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "file_status")


def file_block_listing(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The block listing, written as a table and returned."""
    listing = storage_ops.file_block_listing(file_status(spark, tables))
    return write_table(listing, output or scratch_path(spark, "block-listing"))


def host_block_load(spark: SparkSession, tables: str) -> DataFrame:
    return storage_ops.host_block_load(file_status(spark, tables))


def under_replicated_blocks(spark: SparkSession, tables: str) -> DataFrame:
    return storage_ops.under_replicated_blocks(file_status(spark, tables))


def dataset_storage_summary(spark: SparkSession, tables: str) -> DataFrame:
    return storage_ops.dataset_storage_summary(file_status(spark, tables))


def file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return storage_ops.file_inventory(file_status(spark, tables))
