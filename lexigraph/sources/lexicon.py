"""The segmentation lexicon: dictionary words and stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import lexicon_trim

KINDS = ("word", "stop")


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Trimmed, non-empty entries of the known kinds: word, kind."""
    return (
        lexicon.select(lexicon_trim("word").alias("word"), "kind")
        .filter(F.col("kind").isin(*KINDS) & (F.col("word") != ""))
    )


def dictionary_words(lexicon: DataFrame) -> DataFrame:
    """Distinct (word, kind) pairs with the entries behind each and its length."""
    return (
        clean_lexicon(lexicon)
        .groupBy("word", "kind")
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .withColumn("len_chars", F.char_length("word").cast("int"))
    )
