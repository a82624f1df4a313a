"""Phrases of any length that recur, found without trying every length.

Most places start no phrase that recurs, so places are sifted where they are
read, before any are moved: the hashes of word pairs are counted, and a bitmap of
fixed size tells every task which pairs may be frequent; triples follow in the
same way.  A bitmap may let rare phrases through, never hold frequent ones back,
and all that pass are counted exactly.  Phrases of two and three words are counted
by their text, which adds up within each task.

Longer phrases start where four words recur.  A phrase of 4 * 2^k words is named
by a digest of its two halves' names, so frequent phrases of 4, 8, 16, ... words
take one join each, and only places whose halves are frequent go on.  Counts never
rise as a phrase grows: where the phrases of two such lengths at a place are equally
frequent, every phrase between them is part of the longer one at each of its places
and is skipped.  Elsewhere the gap is halved until the lengths are found at which the
count drops.  A phrase of a length between is named by the two phrases of the lower
length that cover it.  The number of jobs thus grows with the logarithm of the
longest phrase.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.text import space_words
from lexigraph.session import stage_table

LEAST_PLACES = 10
# Words of the shortest phrases that are found by place.
BASE = 4
# Rows of 64 bits in a bitmap of phrases that may be frequent.
SLOTS = 1 << 20


def _digest(*parts: Column | str) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _starts(lines: DataFrame) -> DataFrame:
    """line, file, pos, before, w0 ... w3 for every word w0: the word before it and those that follow, null past the line's ends."""
    following = [F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(BASE)]
    before = F.concat(F.array(F.lit(None).cast("string")), "words").alias("before")
    around = F.posexplode(F.arrays_zip(before, *following)).alias("pos", "around")
    return lines.select("line", "file", around).select("line", "file", "pos", "around.*").where("w0 is not null")


def _name(first: int, size: int) -> Column:
    return F.xxhash64(*[f"w{i}" for i in range(first, first + size)])


def _slot(name: Column) -> Column:
    return F.shiftright(name, 6).bitwiseAND(F.lit(SLOTS - 1))


def _bitmap(starts: DataFrame, size: int, least: int) -> DataFrame:
    """slot, bits: marks the names of all phrases of ``size`` words with ``least`` places or more."""
    named = starts.where(f"w{size - 1} is not null").select(_name(0, size).alias("name"))
    often = named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    marks = often.groupBy(_slot(F.col("name")).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(name & 63 as int)))").alias("bits"))
    return stage_table(marks, "phrase-bitmap")


def _maybe_frequent(starts: DataFrame, bitmap: DataFrame, size: int, first: int = 0) -> DataFrame:
    """The ``starts`` whose ``size`` words from number ``first`` on are marked in ``bitmap``."""
    named = starts.where(f"w{first + size - 1} is not null").withColumn("name", _name(first, size))
    marked = named.join(F.broadcast(bitmap), _slot(F.col("name")) == F.col("slot"))
    return marked.where("shiftright(bits, cast(name & 63 as int)) & 1 = 1").drop("name", "slot", "bits")


def _short_phrases(pairs: DataFrame, triples: DataFrame, least: int) -> DataFrame:
    """phrase, n_words, n, n_files of phrases of two and three words that neither always follow nor always precede the same word."""

    def spelt(starts: DataFrame, size: int) -> DataFrame:
        phrase = F.concat_ws(" ", *[f"w{i}" for i in range(size)])
        sides = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(side) for c, side in (("before", "before"), (f"w{size}", "after"))]
        return starts.select(phrase.alias("phrase"), F.lit(size).alias("n_words"), "file", *sides)

    found = spelt(pairs, 2).unionByName(spelt(triples, 3))
    counted = found.groupBy("phrase", "n_words").agg(
        F.count(F.lit(1)).alias("n"),
        *[f(side).alias(f"{name}_{side}") for side in ("before", "after") for name, f in (("some", F.count), ("lowest", F.min), ("highest", F.max))],
    )
    whole = " and ".join(f"(some_{side} < n or lowest_{side} != highest_{side})" for side in ("before", "after"))
    kept = counted.where(F.col("n") >= least).where(whole).select("phrase", "n_words", "n")
    files = found.select("phrase", "file").distinct().groupBy("phrase").agg(F.count(F.lit(1)).alias("n_files"))
    return kept.join(files, "phrase")


def _frequent(places: DataFrame, least: int) -> DataFrame:
    """The places (line, pos, name, ...) whose name occurs ``least`` times or more, with that number n."""
    often = places.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return places.join(often, "name")


def doubling_levels(starts: DataFrame, least: int) -> list[DataFrame]:
    """Places of frequent phrases of 4, 8, 16, ... words; the last level is empty, and the first also has file and before."""
    words = [F.concat(F.col(f"w{i}"), F.lit(" ")).cast("binary") for i in range(BASE)]
    first = starts.select("line", "pos", "file", F.when(F.col("before").isNotNull(), F.xxhash64("before")).alias("before"), _digest(*words).alias("name"))
    levels = [stage_table(_frequent(first, least), "phrases")]
    while not levels[-1].isEmpty():
        size = BASE << (len(levels) - 1)
        second = levels[-1].select("line", (F.col("pos") - size).alias("pos"), F.col("name").alias("second"))
        doubled = levels[-1].join(second, ["line", "pos"]).select("line", "pos", _digest("name", "second").alias("name"))
        levels.append(stage_table(_frequent(doubled, least), "phrases"))
    return levels


def _gaps(levels: list[DataFrame]) -> DataFrame:
    """Places where the phrase of ``high`` words is rarer than that of ``low`` words, which is called ``name``."""
    found = []
    for k, (level, longer) in enumerate(zip(levels, levels[1:])):
        size = F.lit(BASE << k)
        gaps = level.join(longer.select("line", "pos", F.col("n").alias("n_high")), ["line", "pos"], "left")
        found.append(
            gaps.select(
                "line", "pos", size.alias("size"), F.col("name").alias("first"), size.alias("low"), "name", "n",
                (2 * size).alias("high"), F.coalesce("n_high", F.lit(0)).alias("n_high"),
            ).where("n > n_high")
        )
    return reduce(DataFrame.unionByName, found)


def _halved(gaps: DataFrame, covers: DataFrame, least: int) -> DataFrame:
    """The gaps on either side of each gap's middle, where the count drops."""
    middle = gaps.withColumn("middle", F.expr("(low + high) div 2").cast("int"))
    middle = middle.withColumn("last_pos", F.col("pos") + F.col("middle") - F.col("size")).join(covers, ["line", "size", "last_pos"], "left")
    # Phrases that end in rare words are rare; a name of their own keeps them from meeting in one task.
    place = F.concat_ws(" ", "line", "pos", "size", "low").cast("binary")
    named = middle.withColumn("between", _digest("first", F.coalesce("last", place), F.col("middle").cast("string").cast("binary")))
    often = named.where("last is not null").groupBy("between").agg(F.count(F.lit(1)).alias("n_middle")).where(F.col("n_middle") >= least)
    counted = named.join(often, "between", "left").withColumn("n_middle", F.coalesce("n_middle", F.lit(0)))
    below = counted.where("n > n_middle").withColumns({"high": F.col("middle"), "n_high": F.col("n_middle")})
    above = counted.where("n_middle > n_high").withColumns({"low": F.col("middle"), "name": F.col("between"), "n": F.col("n_middle")})
    return below.select(*gaps.columns).unionByName(above.select(*gaps.columns))


def frequent_phrases(lines: DataFrame, least: int = LEAST_PLACES, value: str = "value", file: str = "file_name") -> DataFrame:
    """phrase, n_words, n, n_files of phrases of two or more words with at least ``least`` places, which must be 2 or more.

    A phrase is left out if a longer one that contains it has as many places.
    Words are parted by spaces; lines that are null or hold no word have no phrases.
    """
    if least < 2:
        raise ValueError("a phrase recurs only if it has at least two places")
    words = F.filter(space_words(value), lambda w: w != "")
    lines = lines.select(F.col(file).alias("file"), words.alias("words")).withColumn("line", F.monotonically_increasing_id())
    lines = stage_table(lines, "phrase-lines")
    starts = _starts(lines)
    common_pairs = _bitmap(starts, 2, least)
    common_triples = _bitmap(_maybe_frequent(_maybe_frequent(starts, common_pairs, 2), common_pairs, 2, 1), 3, least)
    triples = _maybe_frequent(starts, common_triples, 3)
    short = _short_phrases(_maybe_frequent(starts, common_pairs, 2), triples, least)
    levels = doubling_levels(_maybe_frequent(triples, common_triples, 3, 1), least)
    if len(levels) == 1:
        return short
    covers = [
        level.select("line", F.lit(BASE << k).alias("size"), F.col("pos").alias("last_pos"), F.col("name").alias("last"))
        for k, level in enumerate(levels)
    ]
    gaps, ends = stage_table(_gaps(levels), "phrase-gaps"), []
    while gaps is not None:
        ends.append(gaps.where("high - low = 1"))
        wide = gaps.where("high - low > 1")
        gaps = None if wide.isEmpty() else stage_table(_halved(wide, reduce(DataFrame.unionByName, covers), least), "phrase-gaps")
    return short.unionByName(_long_phrases(reduce(DataFrame.unionByName, ends), levels[0], lines))


def _long_phrases(places: DataFrame, starts: DataFrame, lines: DataFrame) -> DataFrame:
    """The phrases at ``places`` that do not always follow the same word, spelt out."""
    found = places.select("line", "pos", F.col("low").alias("n_words"), "name").join(starts.select("line", "pos", "file", "before"), ["line", "pos"])
    # One row per file first: files are then counted without a distinct.
    sides = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest"), F.min("place").alias("place")]
    by_file = (
        found.select("name", "n_words", "file", "before", F.col("before").alias("lowest"), F.col("before").alias("highest"), F.struct("line", "pos").alias("place"))
        .groupBy("name", "n_words", "file")
        .agg(F.count(F.lit(1)).alias("n"), F.count("before").alias("preceded"), *sides)
    )
    phrases = by_file.groupBy("name", "n_words").agg(
        F.sum("n").alias("n"), F.sum("preceded").alias("preceded"), F.count(F.lit(1)).alias("n_files"), *sides
    )
    kept = phrases.where("preceded < n or lowest != highest").select("place.line", "place.pos", "n_words", "n", "n_files")
    # Written first, so the planner knows how few they are and leaves the lines where they lie.
    kept = stage_table(kept, "long-phrases")
    spelt = F.array_join(F.slice("words", F.col("pos") + 1, F.col("n_words")), " ")
    return kept.join(lines.select("line", "words"), "line").select(spelt.alias("phrase"), "n_words", "n", "n_files")
