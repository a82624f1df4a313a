"""Free-text search, against scores summed one query at a time."""

import math

import pyarrow as pa

from lexigraph.operators.search import _best_in_block, query_terms, search
from lexigraph.plans import corpus, jobs
from lexigraph.session import read_table


def test_answers_equal_a_plain_search(spark, odd, tmp_path):
    scores = {}
    for r in corpus.tfidf_scores(spark, odd).collect():
        scores.setdefault(r.term, []).append((r.doc_id, r.score))
    asked = query_terms(read_table(spark, odd, "search_queries"), read_table(spark, odd, "lexicon")).collect()
    wanted = {}
    for query in asked:
        docs = {}
        for term in query.terms:
            for doc_id, score in scores.get(term, []):
                docs.setdefault(doc_id, []).append(score)
        best = sorted(((float(f"{math.fsum(s):.9e}"), d, len(s)) for d, s in docs.items()), key=lambda x: (-x[0], x[1]))[:10]
        for i, (score, doc_id, n) in enumerate(best):
            wanted[query.query_id, i + 1] = (doc_id, n, score)
    rows = jobs.corpus_search_job(spark, odd, str(tmp_path / "answers")).collect()
    got = {(r.query_id, r.rank_pos): (r.doc_id, r.n_terms, float(f"{r.score:.9e}")) for r in rows}
    assert len(rows) == len(got) and got and got == wanted


def test_a_block_hands_on_its_best_documents_only():
    docs = pa.table({"doc_id": ["d", "b", "c", "a"], "terms": [[1], [1], [1, 2], [1]], "scores": [[2.0], [2.0], [1.0, 0.5], [1.0]]})
    searches = pa.table({"search": [7, 8], "terms": [[1, 2], [3]]})
    assert _best_in_block(3)(docs, searches).to_pylist() == [
        {"search": 7, "doc_id": "b", "score": 2.0, "n_terms": 1},
        {"search": 7, "doc_id": "d", "score": 2.0, "n_terms": 1},
        {"search": 7, "doc_id": "c", "score": 1.5, "n_terms": 2},
    ]


def test_answers_do_not_depend_on_the_blocks(spark):
    lexicon = spark.createDataFrame([("dict", "天地")], "kind string, word string")
    queries = spark.createDataFrame([(1, "天地 x"), (2, "X 天地"), (3, "y"), (4, None), (5, "none")], "query_id long, text string")
    rows = [(f"d{i:02}", term, float(i % n)) for i in range(40) for term, n in (("天地", 3), ("x", 4), ("y", 1))]
    scores = spark.createDataFrame(rows, "doc_id string, term string, score double")
    whole = search(queries, lexicon, scores).collect()
    parts = search(queries, lexicon, scores, block_scores=20, block_searches=1).collect()
    assert len(whole) == 30 and sorted(whole) == sorted(parts)
    assert [r.doc_id for r in sorted(whole) if r.query_id == 3] == [f"d{i:02}" for i in range(10)]
