"""Word counting over lines of free text.

Words are the pieces of a line split at single spaces, as a Java
``split(" ")`` cuts them: inner and leading empty words count, trailing
ones do not, an empty line is one empty word, and a line of spaces is none.
Words compare byte for byte; case and Unicode form are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.text import space_words
from lexigraph.operators.ordering import with_global_position


def space_tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, pos (0-based), word."""
    return lines.select(*keep, F.posexplode(space_words(value)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """word, n: occurrences of each distinct word.

    Partial counts are combined inside each task before the shuffle, so a
    word that makes up a large share of the text costs one row per task.
    """
    words = lines.select(F.explode(space_words(value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_group(lines: DataFrame, group: str, value: str = "value") -> DataFrame:
    """group, word, n: word counts within each value of ``group``."""
    words = lines.select(group, F.explode(space_words(value)).alias("word"))
    return words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))


def sorted_word_counts(counts: DataFrame) -> DataFrame:
    """pos, word, n: counts in UTF-8 byte order of the word, numbered from 1."""
    return with_global_position(counts, ["word"], "pos").select("pos", "word", "n")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """rank_pos, word, n for the ``k`` most frequent words (ties by word bytes)."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    # At most k rows remain, so a single ordered window is cheap here.
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_pos"), "word", "n")


# Characters that separate folded words: Unicode White_Space and U+200B.
FOLD_SEPARATORS = r"[\p{IsWhite_Space}\x{200B}]+"


def fold_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines without a leading BOM, in NFC and lower case (full case mapping).

    Pure-ASCII lines are already in NFC and lower-case exactly in the JVM;
    only the other lines take the Arrow-batched Python path for NFC.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import unicodedata

        for pdf in batches:
            folded = [
                unicodedata.normalize("NFC", v[1:] if v.startswith("\ufeff") else v).lower() for v in pdf["value"]
            ]
            yield pd.DataFrame({"value": folded})

    src = lines.select(F.col(value).alias("value"))
    ascii_only = F.col("value").rlike(r"^[\x{00}-\x{7F}]*$")
    plain = src.filter(ascii_only).select(F.lower("value").alias("value"))
    rest = src.filter(~ascii_only).mapInPandas(fold, "value string")
    return plain.unionByName(rest)


def folded_word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """word, n over case-, form- and white-space-folded words; no empty words."""
    folded = fold_lines(lines, value)
    words = folded.select(F.explode(F.split("value", FOLD_SEPARATORS, -1)).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def space_words_col(value: str = "value"):
    """The word array of a line column (see :func:`space_words`)."""
    return space_words(value)
