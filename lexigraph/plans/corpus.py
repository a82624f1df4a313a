"""Queries over ``corpus_lines`` and ``lexicon``: segmentation and TF-IDF.

Corpus lines are deduplicated by file and line number, parsed as
``doc_id<TAB>content``, segmented by forward longest match on the lexicon,
and scored.  Each function takes the session and the tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import clustering, newwords, similarity, sketches, tfidf, topics
from lexigraph.operators.bestpath import best_path_terms as best_path
from lexigraph.operators.segment import Lexicon, segment_with_lexicon
from lexigraph.session import read_table, scratch_path
from lexigraph.sources import corpus as corpus_src
from lexigraph.sources.lexicon import dictionary_words as lexicon_words
from lexigraph.sources.lines import distinct_lines
from lexigraph.sources.tables import write_table


def corpus_lines(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_lines(read_table(spark, tables, "corpus_lines"))


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """Valid corpus lines: file_name, line_no, doc_id, text."""
    return corpus_src.corpus_documents(corpus_lines(spark, tables))


def lexicon(spark: SparkSession, tables: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, tables, "lexicon"))


def terms(spark: SparkSession, tables: str, docs: DataFrame | None = None) -> DataFrame:
    """file_name, line_no, doc_id, pos, term for every kept term."""
    docs = documents(spark, tables) if docs is None else docs
    lex = read_table(spark, tables, "lexicon")
    return segment_with_lexicon(docs, lex, keep=("file_name", "line_no", "doc_id"))


def term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf.term_frequency(terms(spark, tables))


def corpus_scan(spark: SparkSession, tables: str) -> DataFrame:
    return documents(spark, tables)


def validate_corpus_lines(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Every line's verdict; rejected lines are also written to a quarantine table."""
    verdicts = corpus_src.validate_corpus_lines(corpus_lines(spark, tables))
    write_table(verdicts.filter(~F.col("is_valid")), quarantine or scratch_path(spark, "corpus-quarantine"))
    return verdicts


def dictionary_words(spark: SparkSession, tables: str) -> DataFrame:
    return lexicon_words(read_table(spark, tables, "lexicon"))


def segment(spark: SparkSession, tables: str) -> DataFrame:
    return terms(spark, tables)


def document_count(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf.document_count(documents(spark, tables))


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf.document_frequency(term_frequency(spark, tables))


def _scores(spark: SparkSession, tables: str, idf: str = "floor") -> DataFrame:
    docs = documents(spark, tables)
    tf = tfidf.term_frequency(terms(spark, tables, docs))
    return tfidf.tfidf_scores(tf, tfidf.document_count(docs), idf)


def tfidf_scores(spark: SparkSession, tables: str) -> DataFrame:
    return _scores(spark, tables, "floor")


def tfidf_scores_real_idf(spark: SparkSession, tables: str) -> DataFrame:
    return _scores(spark, tables, "real")


def tfidf_vectors(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf.tfidf_vectors(_scores(spark, tables))


def format_vectors(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf.format_vectors(tfidf_vectors(spark, tables))


def top_terms_per_document(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf.top_terms_per_document(_scores(spark, tables), 10)


def inverse_document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    docs = documents(spark, tables)
    tf = tfidf.term_frequency(terms(spark, tables, docs))
    return tfidf.inverse_document_frequency(tfidf.document_frequency(tf), tfidf.document_count(docs))


def term_counts(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf.term_counts(term_frequency(spark, tables))


def document_lengths(spark: SparkSession, tables: str) -> DataFrame:
    docs = documents(spark, tables)
    return tfidf.document_lengths(docs, tfidf.term_frequency(terms(spark, tables, docs)))


def repeated_corpus_ids(spark: SparkSession, tables: str) -> DataFrame:
    return tfidf.repeated_ids(documents(spark, tables))


def approx_document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    est = sketches.approx_distinct_per_key(terms(spark, tables), "term", "doc_id")
    return est.select("term", F.col("estimate").alias("df_est"))


def similar_document_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of documents with TF-IDF cosine similarity of at least 0.9."""
    return similarity.similar_pairs(_scores(spark, tables), 0.9)


def approx_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate pairs (cosine >= 0.9) found through LSH bands, with exact cosines."""
    return similarity.lsh_pairs(_scores(spark, tables), 0.9)


def tfidf_kmeans_clusters(spark: SparkSession, tables: str, k: int = 8, rounds: int = 10) -> DataFrame:
    """doc_id, cluster, similarity: topics from spherical k-means on TF-IDF vectors."""
    vectors = similarity.unit_vectors(_scores(spark, tables))
    return clustering.spherical_kmeans(vectors, k, rounds)


def top_documents_per_term(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest-scoring documents of each term: keyword search over TF-IDF."""
    return tfidf.top_documents_per_term(_scores(spark, tables), 10)


def term_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of terms within five positions of each other, for collocations."""
    docs = corpus_src.corpus_documents(corpus_lines(spark, tables))
    terms = segment_with_lexicon(docs, read_table(spark, tables, "lexicon"), keep=("file_name", "line_no", "doc_id"))
    return tfidf.cooccurrences(terms, ("file_name", "line_no"))


def new_word_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent Han strings that the lexicon lacks, with cohesion and neighbour entropies."""
    return newwords.new_word_candidates(documents(spark, tables), read_table(spark, tables, "lexicon"))


def best_path_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Terms cut with the general and the domain dictionary, overlaps settled by the whole text."""
    words = read_table(spark, tables, "lexicon").select("word", "kind").union(read_table(spark, tables, "user_words").select("word", "kind"))
    return best_path(documents(spark, tables), words, keep=("file_name", "line_no", "doc_id"))


def latent_topics(spark: SparkSession, tables: str, documents_path: str | None = None) -> DataFrame:
    """Topics as weighted terms; each document's weight in each topic is written as a second table."""
    found, shares = topics.latent_topics(_scores(spark, tables))
    write_table(shares, documents_path or scratch_path(spark, "document-topics"))
    return found
