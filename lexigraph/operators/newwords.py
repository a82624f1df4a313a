"""Frequent Han strings that a dictionary lacks, with measures of how word-like they are.

Everything follows from one table of substring counts.  The characters that
stand before a string s are counted by the strings one longer that end in s,
those after it by the strings that begin with it, and an occurrence at the edge
of a run has a neighbour of its own, which adds nothing to the sum below.  With
c the neighbours' counts and n their total, the entropy -sum(c/n * ln(c/n)) is
ln(n) - sum(c * ln(c)) / n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.segment import HAN_CHAR
from lexigraph.session import stage_table
from lexigraph.sources.lexicon import clean_lexicon

LONGEST_WORD = 4
LEAST_COUNT = 10


def han_strings(docs: DataFrame, longest: int, text: str = "text") -> DataFrame:
    """gram, n: every string of up to ``longest`` Han characters in a row, overlaps included, that occurs twice or more.

    A look-ahead matches at every character, so one pass per length finds all
    places.  Single characters are all kept.
    """
    found = [F.regexp_extract_all(F.col(text), F.lit(f"(?=({HAN_CHAR}{{{size}}}))"), 1) for size in range(1, longest + 1)]
    grams = docs.select(F.explode_outer(F.concat(*found)).alias("gram")).where("gram is not null")
    return grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | (F.char_length("gram") == 1))


def new_word_candidates(docs: DataFrame, lexicon: DataFrame, longest: int = LONGEST_WORD, least: int = LEAST_COUNT) -> DataFrame:
    """word, n, cohesion, left_entropy, right_entropy of strings of 2 to ``longest`` characters.

    Cohesion is the smallest ln(T * n(s) / (n(a) * n(b))) over all ways to cut s
    into a and b, T being the number of Han characters.
    """
    grams = stage_table(han_strings(docs, longest + 1), "han-strings").withColumn("size", F.char_length("gram"))
    total = grams.where("size = 1").agg(F.sum("n").cast("double")).scalar()
    known = clean_lexicon(lexicon).select(F.col("word")).distinct()
    words = grams.where((F.col("size").between(2, longest)) & (F.col("n") >= least)).withColumnRenamed("gram", "word").join(known, "word", "left_anti")

    cuts = words.select("word", "n", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "word", "n", F.expr("left(word, cut)").alias("a"), F.expr("substring(word, cut + 1)").alias("b")
    )
    # A part occurs wherever its word does, so both joins find it.
    parts = grams.where(F.col("size") < longest).select("gram", F.col("n").cast("double").alias("m"))
    weighed = cuts.join(parts.toDF("a", "na"), "a").join(parts.toDF("b", "nb"), "b")
    cohesion = weighed.groupBy("word", "n").agg(F.min(F.ln(F.col("n") / F.col("na") * total / F.col("nb"))).alias("cohesion"))

    longer = grams.where((F.col("size") > 2) & (F.col("n") > 1)).select("gram", "size", (F.col("n") * F.ln("n")).alias("spread"))
    before = longer.groupBy(F.expr("substring(gram, 2)").alias("word")).agg(F.sum("spread").alias("before"))
    after = longer.groupBy(F.expr("left(gram, size - 1)").alias("word")).agg(F.sum("spread").alias("after"))

    def entropy(side: str):
        return F.greatest(F.lit(0.0), F.ln("n") - F.coalesce(side, F.lit(0.0)) / F.col("n"))

    measured = cohesion.join(before, "word", "left").join(after, "word", "left")
    return measured.select("word", "n", "cohesion", entropy("before").alias("left_entropy"), entropy("after").alias("right_entropy"))
