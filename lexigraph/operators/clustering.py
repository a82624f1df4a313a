"""Spherical k-means over TF-IDF unit vectors, as DataFrame joins.

Documents and centroids are sparse (id, term, weight) rows.  Each round
joins document terms with centroid terms, sums the products per (document,
centroid), assigns each document to its most similar centroid, and
rebuilds centroids as the normalised sum of their members.  Each round's
centroids are written to the shared checkpoint folder, cutting lineage.
Seeds are the k documents with the smallest hash of their id, so a rerun
on the same data gives the same clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.session import scratch_path, stage_table


def _assign(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    sims = (
        vectors.join(centroids, "term")
        .groupBy("doc_id", "cluster")
        .agg(F.sum(F.col("w") * F.col("c")).alias("similarity"))
    )
    best = sims.groupBy("doc_id").agg(
        F.max_by(F.struct("cluster", "similarity"), F.struct("similarity", -F.col("cluster"))).alias("b")
    )
    assigned = best.select("doc_id", F.col("b.cluster").alias("cluster"), F.col("b.similarity").alias("similarity"))
    # Documents sharing no term with any centroid join the first cluster.
    docs = vectors.select("doc_id").distinct()
    return docs.join(assigned, "doc_id", "left").select(
        "doc_id", F.coalesce("cluster", F.lit(0)).alias("cluster"), F.coalesce("similarity", F.lit(0.0)).alias("similarity")
    )


def _centroids(vectors: DataFrame, assignment: DataFrame) -> DataFrame:
    sums = vectors.join(assignment.select("doc_id", "cluster"), "doc_id").groupBy("cluster", "term").agg(
        F.sum("w").alias("s")
    )
    norms = sums.groupBy("cluster").agg(F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("norm"))
    return sums.join(norms, "cluster").select("cluster", "term", (F.col("s") / F.col("norm")).alias("c"))


def spherical_kmeans(vectors: DataFrame, k: int = 8, rounds: int = 10) -> DataFrame:
    """doc_id, cluster, similarity (cosine to its centroid) for unit vectors (doc_id, term, w)."""
    spark = vectors.sparkSession
    vectors = stage_table(vectors, "kmeans-vectors")
    seeds = vectors.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(k)
    # The seeds are k rows, so one ordered window is cheap.
    seeds = seeds.withColumn("cluster", F.row_number().over(Window.orderBy("doc_id")) - 1)
    centroids = vectors.join(seeds, "doc_id").select("cluster", "term", F.col("w").alias("c"))
    for _ in range(rounds):
        assignment = _assign(vectors, centroids)
        path = scratch_path(spark, "centroids")
        _centroids(vectors, assignment).write.parquet(path)
        centroids = spark.read.parquet(path)
    return _assign(vectors, centroids)

