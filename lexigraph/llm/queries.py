"""One function of (spark, tables_dir) for each operator, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import bpe, decontamination, exact_dedup, language, line_dedup, mixing, simhash, toxicity, url_filter, warc, whitening
from lexigraph.llm.embedding_dedup import near_duplicate_vectors
from lexigraph.session import read_table, scratch_path

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(id_: Column, divisor: int) -> Column:
    """Rows are held out from training by the checksum of their id."""
    return F.pmod(F.crc32(F.coalesce(id_.cast("string"), F.lit(""))), F.lit(divisor))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded and decoded again, as digests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, _tokenizer_file(bpe.RANK_FILE))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", "kept"
    )


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages without the lines that their site repeats."""
    pages = read_table(spark, tables_dir, "pages")
    cleaned = line_dedup.drop_boilerplate_lines(
        pages, "page_id", url_filter.url_host(F.col("url")), line_dedup.html_lines(F.col("html"))
    )
    return cleaned.withColumnRenamed("id", "page_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _remainder(F.col("doc_id"), 4) == 2)
    path = _tokenizer_file(language.PIECE_FILE)
    languages, model = language.learn(docs.where("not held_out").select("text", "lang"), path)
    found = docs.select("doc_id", "held_out", language.identifier(docs, languages, model, path)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixing.mix(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "source", "copies"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _remainder(F.col("doc_id"), 5) == 0)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    network = toxicity.train(docs.where("not held_out"), labels)
    scored = docs.select("doc_id", "held_out", toxicity.scorer(spark, network)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages archived, and the archives read back."""
    path = scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    urls = read_table(spark, tables_dir, "pages").select(
        "page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path")
    )
    judged = urls.withColumn("judged", url_filter.url_judge(spark, URL_RULES)(F.col("host"), F.col("path")))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the benchmark items that occur in them."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
