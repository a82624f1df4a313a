"""Folders of UTF-8 text files: reading lines and writing ``key<TAB>value`` lines.

Reading uses Spark's text source, which ends a line at LF, CRLF or a lone
CR (or only at LF with ``lf_only``).  That source silently drops a UTF-8
byte-order mark at the start of a file; :func:`read_text_folder` puts it
back so that every character of a line survives the round trip.
"""

from __future__ import annotations

import os
import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.session import stage_table
from lexigraph.sources.tables import refuse_existing

COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"
BOM = "﻿"


def decoded_path(col: Column) -> Column:
    # Spark reports file paths as URIs; undo the percent-encoding but keep '+'.
    return F.url_decode(F.regexp_replace(col, r"\+", "%2B"))


def files_with_bom(spark: SparkSession, path: str) -> DataFrame:
    """URIs of the files under ``path`` that start with a BOM, not percent-encoded.

    The text source drops the mark, so all lines and line feeds it returns
    are shorter than the file.  Only Spark reads the files, so this works on
    every file system that Spark reads.  The size of a compressed file says
    nothing about its lines; such files go without their mark.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    sizes = (
        lines.select(
            decoded_path(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_size").alias("size"),
            (F.octet_length("value") + 1).cast("bigint").alias("read"),
        )
        .groupBy("path", "size")
        .agg(F.sum("read").alias("read"))
    )
    return sizes.filter((F.col("read") < F.col("size")) & ~F.col("path").rlike(COMPRESSED)).select("path")


def read_text_folder(spark: SparkSession, path: str, *, lf_only: bool = False) -> DataFrame:
    """One row per line of every file under ``path``: file_name, value.

    ``file_name`` is the file's path relative to ``path``.  With ``lf_only``
    only LF ends a line and a CR stays part of it.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if lf_only:
        reader = reader.option("lineSep", "\n")
    raw = reader.text(path).select(
        decoded_path(F.col("_metadata.file_path")).alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    bom_paths = stage_table(files_with_bom(spark, path), "marked-files")
    if bom_paths.isEmpty():
        lines = raw.select("_path", "value")
    else:
        # The first line of a file is the first row read from its first block.
        firsts = (
            raw.filter(F.col("_block") == 0)
            .join(bom_paths.withColumnRenamed("path", "_path"), "_path", "left_semi")
            .groupBy("_path")
            .agg(F.min("_row").alias("_row"))
            .withColumn("_bom", F.lit(True))
        )
        lines = raw.join(firsts, ["_path", "_row"], "left").select(
            "_path",
            F.when(F.col("_bom"), F.concat(F.lit(BOM), F.col("value"))).otherwise(F.col("value")).alias("value"),
        )
    return lines.select(relative_path(path, F.col("_path")).alias("file_name"), "value")


def relative_path(folder: str, path: Column) -> Column:
    """``path`` (a decoded file URI under ``folder``) relative to ``folder``.

    ``folder`` may be a URI of any scheme, an absolute path or a relative one.
    """
    inner = posixpath.normpath(re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder) or "/").rstrip("/")
    # A relative folder lies in the working directory, of this machine or of a remote file system.
    before = "" if inner.startswith("/") or not inner else rf"(?:\Q{os.getcwd()}\E|.*?)/"
    pattern = rf"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?{before}\Q{inner}\E/"
    return F.regexp_replace(path, pattern, "")


def kv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text, with the value in its decimal or string form."""
    return df.select(F.concat(F.col(key), F.lit("\t"), F.col(value).cast("string")).alias("value"))


def write_text(lines: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write lines to a path without data, or with ``overwrite`` over what it holds."""
    if not overwrite:
        refuse_existing(lines.sparkSession, path)
    lines.write.mode("overwrite" if overwrite else "append").text(path)


def write_kv_text(df: DataFrame, key: str, value: str, path: str, *, overwrite: bool = False) -> None:
    """Write ``key<TAB>value`` lines as UTF-8 text under ``path``.

    Without ``overwrite`` the write fails if ``path`` holds data, before any
    file is written.  With it, every earlier file under ``path`` is replaced.
    A failed job commits nothing, so no partial files are left behind.
    """
    write_text(kv_lines(df, key, value), path, overwrite=overwrite)


def write_sorted_kv_text(df: DataFrame, key: str, value: str, path: str, *, overwrite: bool = False) -> None:
    """Like :func:`write_kv_text`, with the files in key byte order.

    Keys are range-partitioned and sorted within each task, so the part files
    read in name order give all lines in order; no single task sorts all rows.
    """
    ordered = kv_lines(df.repartitionByRange(F.col(key)).sortWithinPartitions(key), key, value)
    write_text(ordered, path, overwrite=overwrite)


def write_routed_kv_text(df: DataFrame, shard: str, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines into one folder per shard, ``shard=<n>``.

    Within a shard, the part files in name order hold the lines in key byte
    order.  Earlier output under ``path`` is replaced.
    """
    ordered = df.repartitionByRange(F.col(shard), F.col(key)).sortWithinPartitions(shard, key)
    ordered.select(
        F.col(shard), F.concat(F.col(key), F.lit("\t"), F.col(value).cast("string")).alias("value")
    ).write.mode("overwrite").partitionBy(shard).text(path)


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """path, name, length of the data files under ``root``, recursively.

    Lists the tree through the binary-file source without reading any file
    contents.  Like every Spark file source it leaves out empty files and
    names starting with '_' or '.'.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return listing.select(
        "path", F.regexp_extract("path", r"[^/]*$", 0).alias("name"), F.col("length").cast("bigint").alias("length")
    ).filter(F.col("length") > 0)
