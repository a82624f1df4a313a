"""Word splitting and counting on small rows built here, including odd lines."""

import unicodedata

from pyspark.sql import functions as F

from lexigraph.operators import sketches, words
from lexigraph.plans import text as text_plan

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def lines(spark, values, file_name="f"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA)


def counts(df):
    return {r.word: r.n for r in df.collect()}


def test_split_keeps_inner_and_leading_empty_words(spark):
    df = lines(spark, ["a b a", "A  b, ", "", "   ", " c\td"])
    assert counts(words.word_count(df)) == {"": 3, "A": 1, "a": 2, "b": 1, "b,": 1, "c\td": 1}


def test_positions_per_line(spark):
    df = lines(spark, ["A  b, ", " c\td", "   "])
    got = sorted((r.line_no, r.pos, r.word) for r in words.space_tokenize(df).collect())
    assert got == [(1, 0, "A"), (1, 1, ""), (1, 2, "b,"), (2, 0, ""), (2, 1, "c\td")]


def test_cr_bom_and_no_break_space_belong_to_words(spark):
    df = lines(spark, ["﻿x y\r", "a b"])
    assert counts(words.word_count(df)) == {"﻿x": 1, "y\r": 1, "a b": 1}


def test_sorted_positions_follow_utf8_bytes(spark):
    df = spark.createDataFrame([(w, 1) for w in ["é", "a", "B", "2", "10", ""]], "word string, n bigint")
    got = [r.word for r in sorted(words.sorted_word_counts(df).collect(), key=lambda r: r.pos)]
    assert got == ["", "10", "2", "B", "a", "é"]


def test_sorted_positions_are_dense_over_many_partitions(spark):
    df = spark.range(5000).select(F.format_string("w%05d", "id").alias("word"), F.lit(1).cast("bigint").alias("n"))
    got = words.sorted_word_counts(df).collect()
    assert sorted(r.pos for r in got) == list(range(1, 5001))
    assert all(r.word == f"w{r.pos - 1:05d}" for r in got)


def test_top_words_ties_by_bytes(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("", 1)], "word string, n bigint")
    got = [(r.rank_pos, r.word) for r in words.top_words(df, 3).orderBy("rank_pos").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_folded_words(spark):
    decomposed = unicodedata.normalize("NFD", "Café")
    df = lines(spark, ["﻿Café  café", decomposed + "　x​y", "ΣΑΣ\tend"])
    got = counts(words.folded_word_count(df))
    assert got == {"café": 3, "x": 1, "y": 1, "σας": 1, "end": 1}


def test_copies_of_a_line_count_once(spark, sf001):
    table = spark.read.parquet(f"{sf001}/text_lines.parquet")
    total_words = text_plan.word_count(spark, sf001).agg(F.sum("n")).first()[0]
    distinct = table.dropDuplicates(["file_name", "line_no"])
    expected = distinct.select(F.explode(words.space_words_col()).alias("w")).count()
    assert total_words == expected


def test_approx_distinct_within_two_percent(spark, sf001):
    exact = text_plan.word_count(spark, sf001).count()
    est = text_plan.approx_distinct_words(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_words_bounds(spark, sf001):
    wc = text_plan.word_count(spark, sf001).collect()
    total = sum(r.n for r in wc)
    exact = {r.word: r.n for r in wc}
    got = {r.word: r.n_est for r in text_plan.approx_heavy_words(spark, sf001).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0009 * total
        assert abs(est - exact[w]) <= 0.0001 * total


def test_heavy_hitters_with_few_counters(spark):
    # Few counters force the summary to evict words; the bound still holds.
    data = ["hot"] * 500 + ["warm"] * 200 + [f"w{i}" for i in range(300)]
    df = spark.createDataFrame([(w,) for w in data], "word string").repartition(4)
    got = {r.word: r.n_est for r in sketches.heavy_hitters(df, 0.15, 0.03).collect()}
    assert set(got) == {"hot", "warm"}
    assert all(abs(got[w] - n) <= 30 for w, n in [("hot", 500), ("warm", 200)])
