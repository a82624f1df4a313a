"""Reports over a storage tree's file-status listing.

One row per file or directory: path, is_dir, length, replication,
block_size, modified_at, owner and blocks (offset, length, hosts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A path component that starts with '_' or '.': markers, hidden files and
# temporary folders, which are not data.
HIDDEN_COMPONENT = r"(^|/)[_.]"


def file_name(path: str = "path"):
    return F.substring_index(F.col(path), "/", -1)


def data_files(status: DataFrame) -> DataFrame:
    """Entries that are data: not directories, not empty, no hidden component."""
    return status.filter(~F.col("is_dir") & (F.col("length") > 0) & ~F.col("path").rlike(HIDDEN_COMPONENT))


def file_inventory(status: DataFrame) -> DataFrame:
    """path, name, length of every data file."""
    return data_files(status).select("path", file_name().alias("name"), "length")


def file_block_listing(status: DataFrame) -> DataFrame:
    """Every non-directory with replication, block count and block hosts."""
    ordered = F.array_sort(F.col("blocks"))
    hosts = F.transform(ordered, lambda b: F.coalesce(F.array_join(b["hosts"], "-"), F.lit("")))
    return status.filter(~F.col("is_dir")).select(
        "path",
        file_name().alias("name"),
        "length",
        "replication",
        F.when(F.col("blocks").isNull(), F.lit(0)).otherwise(F.size("blocks")).cast("int").alias("block_count"),
        F.when(F.col("blocks").isNull(), F.array().cast("array<string>")).otherwise(hosts).alias("block_hosts"),
    )


def _distinct_hosts(hosts):
    return F.array_distinct(F.filter(hosts, lambda h: h.isNotNull() & (h != "")))


def block_replicas(status: DataFrame) -> DataFrame:
    """path, block (index within the file), length, host: one row per replica."""
    blocks = status.filter(~F.col("is_dir") & F.col("blocks").isNotNull()).select(
        "path", F.posexplode("blocks").alias("block", "b")
    )
    return blocks.select(
        "path", "block", F.col("b.length").alias("length"), F.explode(_distinct_hosts(F.col("b.hosts"))).alias("host")
    )


def host_block_load(status: DataFrame) -> DataFrame:
    """host, replicas, bytes, files for every host holding a replica."""
    return block_replicas(status).groupBy("host").agg(
        F.count(F.lit(1)).alias("replicas"),
        F.sum("length").alias("bytes"),
        F.count_distinct("path").alias("files"),
    )


def under_replicated_blocks(status: DataFrame) -> DataFrame:
    """path, offset, length, replication, hosts for blocks on too few hosts."""
    blocks = status.filter(
        ~F.col("is_dir") & F.col("replication").isNotNull() & F.col("blocks").isNotNull()
    ).select("path", "replication", F.explode("blocks").alias("b"))
    hosts = F.coalesce(F.size(_distinct_hosts(F.col("b.hosts"))), F.lit(0)).cast("int")
    return (
        blocks.select(
            "path", F.col("b.offset").alias("offset"), F.col("b.length").alias("length"), "replication", hosts.alias("hosts")
        ).filter(F.col("hosts") < F.col("replication"))
    )


def dataset_storage_summary(status: DataFrame, root: str = "/data/") -> DataFrame:
    """dataset, files, bytes, last_modified per dataset folder under ``root``."""
    pattern = "^" + root.replace(".", r"\.") + "([^/]+)"
    files = data_files(status).filter(F.col("path").startswith(root))
    return (
        files.withColumn("dataset", F.regexp_extract("path", pattern, 1))
        .filter(F.col("dataset") != "")
        .groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


# A directory's small files are summed in so many parts, each in a task of its own.
MERGE_PARTS = 1024


def merge_plan(status: DataFrame) -> DataFrame:
    """path, length, target, target_length: which small data files to merge.

    A file is small below its block size.  Small files of one directory,
    suffix and block size are laid end to end and cut at every block size:
    files between two cuts merge, and a file that a cut goes through stays
    alone.  Merged files thus fit into a block, and there are at most twice as
    many as full blocks, plus one.
    """
    group = ["directory", "suffix", "block_size"]
    name = file_name()
    small = data_files(status).filter(F.col("length") < F.col("block_size")).select(
        "path",
        "length",
        "block_size",
        F.regexp_extract("path", r"(?s)^(.*)/", 1).alias("directory"),
        F.when(F.contains(name, F.lit(".")), F.substring_index(name, ".", -1)).otherwise("").alias("suffix"),
        F.pmod(F.xxhash64("path"), F.lit(MERGE_PARTS)).alias("part"),
    )
    parts = small.groupBy(*group, "part").agg(F.sum("length").alias("size"))
    before = F.sum("size").over(Window.partitionBy(*group).orderBy("part")) - F.col("size")
    within = F.sum("length").over(Window.partitionBy(*group, "part").orderBy("path").rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        small.join(parts.select(*group, "part", before.alias("before")), [*group, "part"])
        .withColumn("end", F.col("before") + within)
        .withColumn("first", F.expr("(end - length) div block_size"))
        .withColumn("last", F.expr("(end - 1) div block_size"))
    )
    cut = F.when(F.col("first") < F.col("last"), "-cut").otherwise("")
    ending = F.when(F.col("suffix") == "", "").otherwise(F.concat(F.lit("."), "suffix"))
    target = F.concat("directory", F.lit("/merged-"), F.col("block_size").cast("string"), F.lit("-"), F.col("first").cast("string"), cut, ending)
    return placed.select("path", "length", target.alias("target")).withColumn(
        "target_length", F.sum("length").over(Window.partitionBy("target"))
    )
