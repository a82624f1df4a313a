"""Corpus parsing, segmentation and TF-IDF on small corpora built here."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexigraph.functions.text import format_score
from lexigraph.operators import tfidf
from lexigraph.operators.segment import Lexicon, dictionary_pattern, segment_terms
from lexigraph.plans.jobs import corpus_lines_out
from lexigraph.sources.corpus import corpus_documents, validate_corpus_lines
from lexigraph.sources.lexicon import dictionary_words

LINE_SCHEMA = "file_name string, line_no bigint, value string"
F2 = "1\tapple,apple,pear,tea\n2\tPear,fig,tea\n3\tfig,tea\tignored\n 4 \t fig,kiwi \n5\t!!!\nno-tab\n6\t\n\torphan\n"


def corpus(spark, text):
    rows = [("c.txt", i + 1, v) for i, v in enumerate(text.split("\n")[:-1])]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def scores_of(spark, text, idf="floor"):
    docs = corpus_documents(corpus(spark, text))
    tf = tfidf.term_frequency(segment_terms(docs, Lexicon([], []), keep=("doc_id",)))
    return tfidf.tfidf_scores(tf, tfidf.document_count(docs), idf)


def test_validation_reasons(spark):
    got = {r.value: (r.is_valid, r.reason) for r in validate_corpus_lines(corpus(spark, F2 + "   \n7\t\tx\n")).collect()}
    assert got["no-tab"] == (False, "one field")
    assert got["6\t"] == (False, "one field")
    assert got["\torphan"] == (False, "one field")
    assert got["   "] == (False, "empty")
    assert got["7\t\tx"] == (True, None)


def test_fields_are_trimmed(spark):
    docs = {r.doc_id: r.text for r in corpus_documents(corpus(spark, F2 + "7\t\tx\n")).collect()}
    assert docs["4"] == "fig,kiwi"
    assert docs["3"] == "fig,tea"
    assert docs["7"] == ""
    assert "6" not in docs


def test_floored_and_real_scores(spark):
    got = {(r.doc_id, r.term): r.score for r in scores_of(spark, F2).collect()}
    assert got[("1", "apple")] == pytest.approx(2 * math.log(5))
    assert got[("4", "kiwi")] == pytest.approx(math.log(5))
    assert got[("1", "pear")] == pytest.approx(math.log(2))
    assert got[("2", "fig")] == 0.0 and got[("1", "tea")] == 0.0
    real = {(r.doc_id, r.term): r.score for r in scores_of(spark, F2, "real").collect()}
    assert real[("2", "fig")] == pytest.approx(math.log(5 / 3))
    assert all(real[k] >= got[k] - 1e-12 for k in got)


def test_final_lines(spark):
    out = {r.doc_id: r.line for r in corpus_lines_out(scores_of(spark, F2)).collect()}
    assert out == {
        "1": "1\tapple_3.21888\tpear_0.69315\ttea_0\t",
        "2": "2\tfig_0\tpear_0.69315\ttea_0\t",
        "3": "3\tfig_0\ttea_0\t",
        "4": "4\tfig_0\tkiwi_1.60944\t",
    }


def test_repeated_id_counts_each_line(spark):
    text = "1\tfig\n1\tfig,tea\n2\ttea\n7\t\tx\n"
    got = {(r.doc_id, r.term): (r.tf, r.df, r.score) for r in scores_of(spark, text).collect()}
    assert got[("1", "fig")][:2] == (2, 1)
    assert got[("1", "fig")][2] == pytest.approx(2 * math.log(4))
    assert got[("2", "tea")][2] == pytest.approx(math.log(2))


def test_empty_corpus_gives_no_rows(spark):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    docs = corpus_documents(empty)
    assert tfidf.document_count(docs).first().n_docs == 0
    tf = tfidf.term_frequency(segment_terms(docs, Lexicon([], []), keep=("doc_id",)))
    assert tfidf.tfidf_scores(tf, tfidf.document_count(docs)).count() == 0


def test_score_text(spark):
    df = spark.createDataFrame([(0.0,), (math.log(2),), (0.015625,), (1234.5,), (2000 * math.log(2),)], "x double")
    assert [r[0] for r in df.select(format_score("x")).collect()] == ["0", "0.69315", "0.01562", "1,234.5", "1,386.29436"]


def test_segmentation_longest_match(spark):
    lex = Lexicon(["我们", "测试", "智能", "分词", "运行", "效果", "实例"], [])
    docs = spark.createDataFrame([("1", "我们在测试智能分词的运行效果实例Spark4")], "doc_id string, text string")
    terms = [r.term for r in segment_terms(docs, lex).orderBy("pos").collect()]
    assert terms == ["我们", "在", "测试", "智能", "分词", "的", "运行", "效果", "实例", "spark4"]


def test_segmentation_stop_words_keep_positions(spark):
    lex = Lexicon(["我们", "使用", "数据", "数据库", "的"], ["的"])
    docs = spark.createDataFrame([("1", "我们使用的数据库Spark4")], "doc_id string, text string")
    got = [(r.pos, r.term) for r in segment_terms(docs, lex).orderBy("pos").collect()]
    assert got == [(0, "我们"), (1, "使用"), (3, "数据库"), (4, "spark4")]


def test_trie_pattern_prefers_longest_and_backtracks(spark):
    # "abcd" and "ab" are words, "abc" is not: "abcx" must give "ab".
    lex = Lexicon(["ab", "abcd", "我们测", "我们"], [])
    docs = spark.createDataFrame([("1", "我们测我们试")], "doc_id string, text string")
    assert [r.term for r in segment_terms(docs, lex).orderBy("pos").collect()] == ["我们测", "我们", "试"]
    assert "(?=" not in dictionary_pattern(["ab", "abcd"])


def test_trie_matches_plain_alternation_on_many_words(spark):

    rng = random.Random(7)
    alphabet = [chr(c) for c in range(0x4E00, 0x4E00 + 60)]
    vocab = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(400)})
    text = "".join(rng.choice(alphabet) for _ in range(3000))
    docs = spark.createDataFrame([("1", text)], "doc_id string, text string")
    fast = [r.term for r in segment_terms(docs, Lexicon(vocab, [])).orderBy("pos").collect()]
    # Brute force: longest dictionary word at each step, else one character.
    out, i = [], 0
    words = set(vocab)
    while i < len(text):
        for n in range(4, 0, -1):
            if text[i:i + n] in words:
                out.append(text[i:i + n])
                i += n
                break
        else:
            out.append(text[i])
            i += 1
    assert fast == out


def test_lexicon_cleanup(spark):
    lex = spark.createDataFrame(
        [(1, " 我们 ", "word"), (2, "我们　", "word"), (3, "", "word"), (4, "  ", "stop"), (5, "的", "stop"), (6, "x", "other")],
        "entry_id bigint, word string, kind string",
    )
    got = {(r.word, r.kind): (r.n_entries, r.len_chars) for r in dictionary_words(lex).collect()}
    assert got == {("我们", "word"): (2, 2), ("的", "stop"): (1, 1)}


def test_top_documents_split_rounds_equal_one_round(spark):
    from pyspark.sql import Window

    rows = [("hot", f"d{i:03d}", float(i % 17)) for i in range(300)] + [("rare", "d001", 1.0), ("rare", "d002", 1.0)]
    scores = spark.createDataFrame(rows, "term string, doc_id string, score double")
    got = {(r.term, r.rank_pos): (r.doc_id, r.score) for r in tfidf.top_documents_per_term(scores, 10, splits=8).collect()}
    w = Window.partitionBy("term").orderBy(F.desc("score"), F.asc("doc_id"))
    expected = {
        (r.term, r.rank_pos): (r.doc_id, r.score)
        for r in scores.withColumn("rank_pos", F.row_number().over(w)).filter("rank_pos <= 10").collect()
    }
    assert got == expected


def test_approx_document_frequency_within_bound(spark, sf001):
    from lexigraph.plans import corpus as corpus_plan

    exact = {r.term: r.df for r in corpus_plan.document_frequency(spark, sf001).collect()}
    est = {r.term: r.df_est for r in corpus_plan.approx_document_frequency(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - df) <= max(2, 0.03 * df) for t, df in exact.items())


def test_a_large_lexicon_gives_the_longest_matches(spark):
    from lexigraph.operators.segment import segment_with_lexicon

    rng = random.Random(3)
    alphabet = [chr(0x4E00 + i) for i in range(900)]
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randint(2, 3))) for _ in range(300_000)}
    text = "".join(rng.choice(alphabet) for _ in range(4000)) + "".join(sorted(words)[:500])
    lexicon = spark.createDataFrame(pd.DataFrame({"word": sorted(words)})).selectExpr("0L entry_id", "word", "'word' kind")
    docs = spark.createDataFrame([("1", text)], "doc_id string, text string")
    got = [r.term for r in segment_with_lexicon(docs, lexicon, keep=("doc_id",)).orderBy("pos").collect()]
    expected, i = [], 0
    while i < len(text):
        n = next((n for n in (3, 2) if text[i : i + n] in words), 1)
        expected.append(text[i : i + n])
        i += n
    assert got == expected


def test_cooccurrences_within_a_window(spark):
    rows = [("f", 1, "d", 0, "x"), ("f", 1, "d", 1, "y"), ("f", 1, "d", 2, "x"), ("f", 1, "d", 6, "z"), ("f", 2, "d", 0, "z"), ("f", 3, "e", 3, "x"), ("f", 3, "e", 4, "y")]
    terms = spark.createDataFrame(rows, "file_name string, line_no long, doc_id string, pos int, term string")
    got = {(r.term_a, r.term_b): (r.n, r.n_docs) for r in tfidf.cooccurrences(terms, ("file_name", "line_no")).collect()}
    assert got == {("x", "y"): (2, 2), ("x", "x"): (1, 1), ("y", "x"): (1, 1), ("x", "z"): (1, 1)}
