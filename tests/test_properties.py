"""Laws the results must obey, and properties of the plans Spark runs."""

import math
import random

from pyspark.sql import functions as F

from lexigraph.functions.text import ctrl_trim, is_decimal, space_words
from lexigraph.plans import corpus, graph, text


def java_split_space(s: str) -> list[str]:
    """String.split(" ") semantics: trailing empty pieces go; "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_space_words_match_split_semantics(spark):
    rng = random.Random(11)
    alphabet = [" ", " ", "a", "b", "\t", "\r", "é", "﻿", " "]
    samples = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, v string")
    got = {r.i: r.w for r in df.select("i", space_words("v").alias("w")).collect()}
    assert all(got[i] == java_split_space(s) for i, s in enumerate(samples))


def test_trim_and_decimal_match_python(spark):
    import re

    rng = random.Random(5)
    alphabet = ["\x00", "\x1f", " ", "\t", "a", "1", "　", ".", "e", "-", "+", "E"]
    samples = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, v string")
    got = {r.i: (r.t, r.d) for r in df.select("i", ctrl_trim("v").alias("t"), is_decimal("v").alias("d")).collect()}
    pattern = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
    for i, s in enumerate(samples):
        assert got[i][0] == s.strip("".join(chr(c) for c in range(0x21)))
        assert got[i][1] == bool(pattern.fullmatch(s))


def test_tfidf_laws(spark, sf001):
    scores = corpus.tfidf_scores(spark, sf001).collect()
    n_docs = corpus.document_count(spark, sf001).first().n_docs
    terms = corpus.segment(spark, sf001).count()
    assert sum(r.tf for r in scores) == terms
    assert all(1 <= r.df <= n_docs and r.score >= 0 for r in scores)
    assert all(math.isclose(r.score, r.tf * math.log(n_docs // r.df), abs_tol=1e-12) for r in scores)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(
                (
                    sorted(tuple(r) for r in text.word_count(spark, sf001).collect()),
                    sorted(tuple(r) for r in corpus.format_vectors(spark, sf001).collect()),
                    sorted((r.id, round(r.rank, 12)) for r in graph.pagerank_step(spark, sf001).collect()),
                )
            )
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_paths_run_without_python(spark, sf001):
    for df in (text.word_count(spark, sf001), corpus.tfidf_scores(spark, sf001), graph.pagerank_step(spark, sf001)):
        df.collect()
        plan = _plan(df)
        assert "Python" not in plan and "MapInPandas" not in plan and "ArrowEval" not in plan


def test_corpus_is_segmented_once(spark, sf001):
    df = corpus.tfidf_scores(spark, sf001)
    df.collect()
    plan = _plan(df)
    import re

    # The df branch reads the tf shuffle again instead of segmenting anew.
    assert re.search(r"ReusedExchange \[[^\]]*\], Exchange hashpartitioning\(doc_id", plan)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(text.word_count(spark, sf001))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,value:string>" in plan or "loaded_at" not in plan
    plan = graph.pagerank_step(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
