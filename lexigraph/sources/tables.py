"""Writing result tables, and telling whether something was written."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, *, overwrite: bool = True) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return the table read back."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str, source: str = "parquet") -> DataFrame:
    """The table under ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", source == "binaryFile").format(source).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` holds data.

    A folder without data, as a failed write leaves it behind, can be written to.
    """
    listing = "path string, modificationTime timestamp, length bigint, content binary"
    if not read_or_empty(spark, path, listing, "binaryFile").select("path").isEmpty():
        raise FileExistsError(f"output path already exists: {path}")


def mark_done(spark: SparkSession, root: str, step: str) -> None:
    """Record under ``root`` that ``step`` has written all its output."""
    spark.range(1).selectExpr("true AS done").coalesce(1).write.mode("overwrite").parquet(f"{root.rstrip('/')}/done/{step}")


def is_done(spark: SparkSession, root: str, step: str) -> bool:
    return not read_or_empty(spark, f"{root.rstrip('/')}/done/{step}", "done boolean").isEmpty()
