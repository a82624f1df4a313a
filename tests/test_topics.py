"""Latent topics, against an exact factorisation."""

import numpy as np
import pytest

from lexigraph.operators.topics import latent_topics
from lexigraph.plans import corpus

SCORES = "doc_id string, term string, score double"


def check(scores, found, topics):
    """Compare topics with the singular values of the whole matrix."""
    docs, terms = sorted({r[0] for r in scores}), sorted({r[1] for r in scores})
    rows, columns = {d: i for i, d in enumerate(docs)}, {t: i for i, t in enumerate(terms)}
    matrix = np.zeros((len(docs), len(terms)))
    for d, t, s in scores:
        matrix[rows[d], columns[t]] = s
    vectors = np.zeros((max(r.topic for r in found), len(terms)))
    strengths = {r.topic: r.strength for r in found}
    for r in found:
        vectors[r.topic - 1, columns[r.term]] = r.weight
    assert len(found) == vectors.size and np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-6)
    assert np.linalg.norm(matrix @ vectors.T, axis=0) == pytest.approx([strengths[k + 1] for k in range(len(vectors))])
    assert sorted(strengths.values(), reverse=True) == [strengths[k + 1] for k in range(len(vectors))]
    best = np.linalg.svd(matrix, compute_uv=False)
    assert len(vectors) == min(topics, (best > 1e-6 * best[0]).sum())
    assert sum(s * s for s in strengths.values()) >= 0.95 * (best[:topics] ** 2).sum()
    return matrix @ vectors.T, rows


def test_topics_of_few_terms(spark):
    scores = [("a", "x", 3.0), ("a", "y", 4.0), ("b", "z", 2.0), ("c", "x", 6.0), ("c", "y", 8.0), ("d", "none", 0.0)]
    found, documents = latent_topics(spark.createDataFrame(scores, SCORES))
    shares, rows = check(scores, found.collect(), 20)
    for r in documents.collect():
        assert abs(r.weight) == pytest.approx(abs(shares[rows[r.doc_id], r.topic - 1]), abs=1e-9)
    empty = latent_topics(spark.createDataFrame(scores[-1:], SCORES))
    assert empty[0].count() == 0 == empty[1].count()


def test_topics_of_a_corpus(spark, sf001):
    tables = sf001.replace("sf0.01", "sf0.001")
    scores = [(r.doc_id, r.term, r.score) for r in corpus.tfidf_scores(spark, tables).collect()]
    check(scores, corpus.latent_topics(spark, tables).collect(), 20)
