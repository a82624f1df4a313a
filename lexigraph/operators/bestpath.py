"""Segmentation that chooses between overlapping words by the whole text.

A cut picks dictionary words that do not overlap.  Of the rest, each Han
character and each maximal run of other letters and digits is a term too, and
anything else is skipped.  The best cut leaves the fewest Han characters outside
dictionary words, then has the fewest terms; of equally good cuts, the one whose
last term starts earliest, or else is longest, is taken, and so on backwards.

The cuts form a lattice, and the best one is found by dynamic programming over
the text's characters: the best cut of a longer beginning extends the best cut of
a shorter one.  A run must not follow a run directly, so each place keeps its best
cut both with and without a run right before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from lexigraph.sources.lexicon import clean_lexicon

HAN, RUN, OTHER = "\x01", "\x02", "\x03"


def character_kinds(text: Column) -> Column:
    """A character for each one of the text: HAN, RUN (other letters and numbers) or OTHER."""
    others = F.regexp_replace(text, r"[^\p{L}\p{N}\p{IsHan}]", OTHER)
    return F.regexp_replace(F.regexp_replace(others, r"\p{IsHan}", HAN), r"[\p{L}\p{N}]", RUN)


class Dictionary:
    """Words by their last character, with the lengths to try there."""

    def __init__(self, words: Iterable[str]) -> None:
        self.words = {w for w in words if w}
        lengths = defaultdict(set)
        for word in self.words:
            lengths[word[-1]].add(len(word))
        # Longest first: of equally good words that end alike, the longest starts earliest.
        self.lengths = {last: sorted(found, reverse=True) for last, found in lengths.items()}

    def cut(self, text: str, kinds: str) -> list[str]:
        """The terms of the best cut of a lower-cased text."""
        # A cut is (Han characters outside words, terms, start and minus end of the
        # last term, the cut before that term).  Tuples compare in order of
        # preference; the first four entries decide before the last one is reached.
        nothing = (0, 0, 0, 0, None)
        closed, best = [nothing], [nothing]  # without a run right before the place, and of both kinds
        run = None  # the best cut with a run right before the place
        words, lengths = self.words, self.lengths
        for end, (last, kind) in enumerate(zip(text, kinds), 1):
            before = best[-1]
            if kind == HAN:
                found = (before[0] + 1, before[1] + 1, end - 1, -end, before)
            elif kind == OTHER:
                found = before
            else:
                found = None
            for length in lengths.get(last, ()):
                start = end - length
                if start >= 0 and text[start:end] in words:
                    earlier = best[start]
                    option = (earlier[0], earlier[1] + 1, start, -end, earlier)
                    if found is None or option[:4] < found[:4]:
                        found = option
            if kind == RUN:
                earlier = closed[-1]
                new = earlier and (earlier[0], earlier[1] + 1, end - 1, -end, earlier)
                longer = run and (run[0], run[1], run[2], -end, run[4])
                run = min((o for o in (longer, new) if o), key=lambda o: o[:4])
            else:
                run = None
            closed.append(found)
            # A dictionary word wins over an equal run, as more may stand before it.
            best.append(found if run is None or (found and found[:4] <= run[:4]) else run)
        terms, now = [], best[-1]
        while now[4] is not None:
            terms.append(text[now[2] : -now[3]])
            now = now[4]
        return terms[::-1]


def best_path_terms(docs: DataFrame, lexicon: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns, pos (0-based, stop words counted) and term of every term that is no stop word.

    ``lexicon`` has the words of one or more dictionaries as (word, kind); stop
    words take part in the cut.  Words and texts are compared in lower case.
    Dictionaries do not grow with the texts, so their words are sent to every task.
    """
    entries = clean_lexicon(lexicon).select(F.lower("word").alias("word"), "kind").distinct().collect()
    shared = docs.sparkSession.sparkContext.broadcast(Dictionary(r.word for r in entries))
    stops = sorted({r.word for r in entries if r.kind == "stop"})

    @F.pandas_udf(ArrayType(StringType()))
    def cut(texts: pd.Series, kinds: pd.Series) -> pd.Series:
        return pd.Series([shared.value.cut(t, k) for t, k in zip(texts, kinds)])

    lower = docs.select(*keep, F.coalesce(F.lower(text), F.lit("")).alias("_text"))
    terms = lower.select(*keep, F.posexplode_outer(cut(F.col("_text"), character_kinds(F.col("_text")))).alias("pos", "term"))
    found = terms.where("term is not null").withColumn("pos", F.col("pos").cast("int"))
    return found.where(~F.col("term").isin(stops)) if stops else found
