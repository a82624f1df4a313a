"""From raw documents to tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before kept.  Its result is written
to the shared checkpoint folder and read again, so a stage that has finished is
never computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import bpe, exact_dedup, mixing, simhash, toxicity
from lexigraph.session import read_table, stage_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    network = toxicity.train(docs, labels)
    return docs.where(toxicity.scorer(spark, network)(F.col("text")) < 0.5)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source and the token ids with their byte offsets."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    return bpe.encode(docs.select("doc_id", "source", "text"), path).select("doc_id", "source", "tokens.ids", "tokens.offsets")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
