"""Free-text search: the documents that match each query best by TF-IDF score.

Queries with the same terms are answered once.  Matches are as many as searches
times documents, so they never become rows: documents and searches are dealt into
blocks, a task scores one block of documents for one block of searches in arrays,
and only its best documents for each search go on to be ranked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.segment import segment_with_lexicon
from lexigraph.operators.tfidf import best_documents
from lexigraph.session import stage_table

ANSWERS = 10
# Scored terms of documents, and searches, that one task holds at a time.
BLOCK_SCORES = 2_000_000
BLOCK_SEARCHES = 20_000


def query_terms(queries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """query_id, terms: each query's distinct terms in order; queries without terms have no row."""
    terms = segment_with_lexicon(queries, lexicon, keep=("query_id",))
    return terms.groupBy("query_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The row number and the value of every entry of a list column."""
    sizes = pc.list_value_length(table[name]).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), pc.list_flatten(table[name]).to_numpy()


def _best_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(docs: pa.Table, searches: pa.Table) -> pa.Table:
        # In order of doc_id, so that of equal scores the first place wins.
        docs = docs.take(pc.sort_indices(docs["doc_id"]))
        doc, term = _lists(docs, "terms")
        by_term = np.argsort(term, kind="stable")
        doc, term, score = doc[by_term], term[by_term], _lists(docs, "scores")[1][by_term]
        row, wanted = _lists(searches, "terms")
        starts, ends = np.searchsorted(term, wanted), np.searchsorted(term, wanted, "right")
        cuts = np.searchsorted(row, np.arange(len(searches) + 1))
        rows, places, scores, counts = [], [], [], []
        for i in range(len(searches)):
            spans = [slice(a, b) for a, b in zip(starts[cuts[i] : cuts[i + 1]], ends[cuts[i] : cuts[i + 1]])]
            hits = np.concatenate([doc[s] for s in spans])
            n_terms = np.bincount(hits, minlength=len(docs))
            found = np.flatnonzero(n_terms)
            total = np.bincount(hits, np.concatenate([score[s] for s in spans]), minlength=len(docs))[found]
            if len(found) > k:
                # Scores that may tie with the last one kept take part.
                near = total >= np.partition(total, -k)[-k] * (1 - 1e-8)
                found, total = found[near], total[near]
                values, which = np.unique(total, return_inverse=True)
                rounded = np.array([float(f"{v:.9e}") for v in values])[which]
                first = np.argsort(-rounded, kind="stable")[:k]
                found, total = found[first], total[first]
            rows.append(np.full(len(found), i))
            places.append(found)
            scores.append(total)
            counts.append(n_terms[found])
        if not rows:
            rows, places, scores, counts = [[np.zeros(0, np.int64)]] * 4
        return pa.table({
            "search": searches["search"].take(pa.array(np.concatenate(rows))),
            "doc_id": docs["doc_id"].take(pa.array(np.concatenate(places))),
            "score": np.concatenate(scores).astype(np.float64),
            "n_terms": np.concatenate(counts).astype(np.int64),
        })

    return best


def search(
    queries: DataFrame,
    lexicon: DataFrame,
    scores: DataFrame,
    k: int = ANSWERS,
    block_scores: int = BLOCK_SCORES,
    block_searches: int = BLOCK_SEARCHES,
) -> DataFrame:
    """query_id, rank_pos, doc_id, score, n_terms: the ``k`` best documents for each query (query_id, text).

    ``scores`` has doc_id, term and score.  A document matches with any of the
    terms, its score is the sum over those it has, and equal scores order by doc_id.
    """
    asked = stage_table(query_terms(queries, lexicon), "asked")
    searches = stage_table(asked.select("terms").distinct().withColumn("search", F.monotonically_increasing_id()), "searches")
    each = searches.select("search", F.explode("terms").alias("term"))
    # Terms go by number, which keeps blocks small.
    numbers = stage_table(each.select("term").distinct().withColumn("number", F.monotonically_increasing_id()), "search-terms")
    wanted = each.join(numbers, "term").groupBy("search").agg(F.collect_list("number").alias("terms"))
    entries = F.collect_list(F.struct(F.col("number").alias("term"), "score")).alias("entries")
    docs = stage_table(scores.join(numbers, "term").groupBy("doc_id").agg(entries), "search-documents")

    doc_blocks = 1 + (docs.agg(F.sum(F.size("entries"))).first()[0] or 0) // block_scores
    search_blocks = 1 + searches.count() // block_searches
    dealt_docs = docs.select(
        "doc_id", F.col("entries.term").alias("terms"), F.col("entries.score").alias("scores"),
        F.pmod(F.xxhash64("doc_id"), F.lit(doc_blocks)).alias("docs"),
        F.explode(F.sequence(F.lit(0), F.lit(search_blocks - 1))).alias("block"),
    )
    dealt_searches = wanted.select(
        "search", "terms", F.explode(F.sequence(F.lit(0), F.lit(doc_blocks - 1)).cast("array<long>")).alias("docs"),
        F.pmod(F.xxhash64("search"), F.lit(search_blocks)).cast("int").alias("block"),
    )
    pairs = dealt_docs.groupBy("docs", "block").cogroup(dealt_searches.groupBy("docs", "block"))
    matches = pairs.applyInArrow(_best_in_block(k), "search long, doc_id string, score double, n_terms long")
    best = best_documents(matches, "search", k).join(searches, "search")
    return asked.join(best, "terms").select("query_id", "rank_pos", "doc_id", "score", "n_terms")
