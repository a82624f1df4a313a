"""TF-IDF over a segmented corpus.

tf is a term's raw count in a document (all lines of one id pooled); df is
the number of distinct ids having the term; N counts valid lines, so an id
on several lines counts once per line.  The score is
``tf * ln(floor(N / df))`` by default: the ratio is floored before the log,
so a term in more than half of the documents scores 0.  ``idf="real"`` uses
the real-valued ratio instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.text import format_entries


def term_frequency(terms: DataFrame) -> DataFrame:
    """doc_id, term, tf from one row per term occurrence."""
    return terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def document_count(docs: DataFrame) -> DataFrame:
    """One row, n_docs: the number of document lines (0 for an empty corpus)."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """term, df: tf rows are distinct per (doc_id, term), so a count suffices.

    Counting the documents where tf > 0 (all of them) rather than rows keeps the tf
    aggregation identical to the one the scores use, so Spark reuses its
    shuffle and the corpus is segmented once.
    """
    return tf.groupBy("term").agg(F.count(F.when(F.col("tf") > 0, True)).alias("df"))


def idf_expr(n_docs: Column, df: Column, idf: str = "floor") -> Column:
    if idf == "floor":
        return F.ln(F.floor(n_docs / df))
    if idf == "real":
        return F.ln(n_docs / df)
    raise ValueError(f"unknown idf form {idf!r}; use 'floor' or 'real'")


def term_stats(tf: DataFrame, df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """doc_id, term, tf, df, n_docs.

    The join on term is left to the adaptive planner: it broadcasts the
    vocabulary when its measured size allows and otherwise splits skewed
    terms across tasks.  N enters as a scalar subquery, evaluated once.
    """
    n = n_docs.select("n_docs").scalar()
    return tf.join(df, "term").select("doc_id", "term", "tf", "df", n.alias("n_docs"))


def score(stats: DataFrame, idf: str = "floor") -> DataFrame:
    """Add score = tf * idf to rows holding tf, df and n_docs."""
    return stats.withColumn("score", F.col("tf") * idf_expr(F.col("n_docs"), F.col("df"), idf))


def tfidf_scores(tf: DataFrame, n_docs: DataFrame, idf: str = "floor") -> DataFrame:
    """doc_id, term, tf, df, score."""
    stats = term_stats(tf, document_frequency(tf), n_docs)
    return score(stats, idf).select("doc_id", "term", "tf", "df", "score")


def inverse_document_frequency(df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """term, df, n_docs, idf with the floored ratio."""
    n = n_docs.select("n_docs").scalar()
    out = df.select("term", "df", n.alias("n_docs"))
    return out.withColumn("idf", idf_expr(F.col("n_docs"), F.col("df")))


def tfidf_vectors(scores: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """keys, terms: each document's (term, score) pairs in code-point order of term."""
    return scores.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("term", "score"))).alias("terms"))


def format_vectors(vectors: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """keys, line: ``term_score<TAB>`` per entry, scores in US style."""
    return vectors.select(*keys, format_entries("terms").alias("line"))


def tie_key(score: Column) -> Column:
    """The score to ten significant digits, so that scores equal up to
    rounding noise tie and fall back to the term order."""
    return F.format_string("%.9e", score).cast("double")


def top_terms_per_document(scores: DataFrame, k: int = 10) -> DataFrame:
    """doc_id, rank_pos, term, score for each document's ``k`` best terms."""
    w = Window.partitionBy("doc_id").orderBy(F.desc(tie_key(F.col("score"))), F.asc("term"))
    ranked = scores.select("doc_id", "term", "score", F.row_number().over(w).alias("rank_pos"))
    return ranked.filter(F.col("rank_pos") <= k).select(
        "doc_id", F.col("rank_pos").cast("int"), "term", "score"
    )


def term_counts(tf: DataFrame) -> DataFrame:
    """term, n (occurrences), df (documents)."""
    return tf.groupBy("term").agg(F.sum("tf").alias("n"), F.count(F.lit(1)).alias("df"))


def document_lengths(docs: DataFrame, tf: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_terms, n_distinct for every id with a valid line."""
    lines = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines"))
    sizes = tf.groupBy("doc_id").agg(F.sum("tf").alias("n_terms"), F.count(F.lit(1)).alias("n_distinct"))
    return lines.join(sizes, "doc_id", "left").select(
        "doc_id",
        "n_lines",
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def repeated_ids(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, files for ids on two or more document lines."""
    return (
        docs.groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_set("file_name")).alias("files"))
        .filter(F.col("n_lines") >= 2)
    )


# Sub-groups a term's documents are split into before the final top-k, so a
# term found in a large share of all documents is ranked by many tasks.
TOP_K_SPLITS = 64


def best_documents(scores: DataFrame, group: str, k: int, splits: int = TOP_K_SPLITS) -> DataFrame:
    """The ``k`` best-scoring rows of each ``group``, with their rank_pos.

    Two rounds: the top k within (group, hash of doc_id mod ``splits``), then
    the top k of those at most ``splits * k`` rows per group.  Ties order by
    doc_id; scores equal to ten significant digits tie.
    """
    order = [F.desc(tie_key(F.col("score"))), F.asc("doc_id")]
    salted = scores.withColumn("_split", F.pmod(F.xxhash64("doc_id"), F.lit(splits)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_split").orderBy(*order)))
    kept = first.filter(F.col("_r") <= k).drop("_r", "_split")
    final = kept.withColumn("rank_pos", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return final.filter(F.col("rank_pos") <= k)


def top_documents_per_term(scores: DataFrame, k: int = 10, splits: int = TOP_K_SPLITS) -> DataFrame:
    """term, rank_pos, doc_id, score for each term's ``k`` best-scoring documents."""
    best = best_documents(scores.select("term", "doc_id", "score"), "term", k, splits)
    return best.select("term", "rank_pos", "doc_id", "score")


def cooccurrences(terms: DataFrame, line: tuple[str, ...], reach: int = 4) -> DataFrame:
    """term_a, term_b, n, n_docs: ordered pairs of terms at most ``reach`` positions apart on a line.

    ``terms`` has the ``line`` columns, doc_id, pos and term.  Every term looks
    at the few that follow it, so a line costs as many rows as it has pairs.
    """
    following = Window.partitionBy(*line).orderBy("pos")
    ahead = F.array(*[F.lead(F.struct("pos", "term"), i).over(following) for i in range(1, reach + 1)])
    near = terms.withColumn("ahead", ahead).select(
        "doc_id", "pos", F.col("term").alias("term_a"), F.explode(F.filter("ahead", lambda x: x["pos"] <= F.col("pos") + reach)).alias("b")
    )
    # One row per document first: documents are then counted without a distinct.
    per_doc = near.groupBy("doc_id", "term_a", F.col("b.term").alias("term_b")).agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("term_a", "term_b").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_docs"))
