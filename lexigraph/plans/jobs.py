"""File-to-file jobs: read inputs, compute, write text or tables, read back.

Each job writes its output with Spark's committer, so a failed job leaves
no partial files, and returns what it wrote, read back from storage.  Paths
are arguments; when left out, a fresh path under the shared checkpoint
folder is used, for a one-off run over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import graph as graph_ops
from lexigraph.operators import stagestats, tfidf, words
from lexigraph.operators.iterate import RankIteration
from lexigraph.operators.ordering import with_global_position
from lexigraph.operators.refresh import RankRefresh, changed_lines, newest_changes
from lexigraph.operators.search import search
from lexigraph.operators.segment import segment_with_lexicon
from lexigraph.operators.storage import file_inventory, merge_plan
from lexigraph.plans import corpus as corpus_plan
from lexigraph.plans import graph as graph_plan
from lexigraph.plans import text as text_plan
from lexigraph.session import read_table, scratch_path, stage_table
from lexigraph.sources import adjacency
from lexigraph.sources import corpus as corpus_src
from lexigraph.sources import stage as stage_src
from lexigraph.sources.tables import refuse_existing, write_table
from lexigraph.sources.textfiles import (
    read_text_folder,
    write_kv_text,
    write_routed_kv_text,
    write_sorted_kv_text,
    write_text,
)

# A written line ``key<TAB>decimal``; the key may itself hold tabs.
KV_LINE = r"(?s)^(.*)\t([0-9]+)\z"


def read_kv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by the kv sinks, split at LF only: line."""
    return read_text_folder(spark, path, lf_only=True).select(F.col("value").alias("line"))


# -- sinks -------------------------------------------------------------------


def kv_text_sink(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write word counts as ``word<TAB>n`` to a new path; return the lines."""
    path = path or scratch_path(spark, "kv")
    write_kv_text(text_plan.word_count(spark, tables), "word", "n", path)
    return read_kv_lines(spark, path)


def overwrite_sink(spark: SparkSession, tables: str, path: str | None = None, hot_file: str = "logs/merged/app.log") -> DataFrame:
    """Write one file's word counts, then all word counts over them; return the lines.

    The second write replaces every file of the first; it never reads the
    path it replaces.
    """
    path = path or scratch_path(spark, "overwrite")
    lines = text_plan.text_lines(spark, tables)
    write_kv_text(words.word_count(lines.filter(F.col("file_name") == hot_file)), "word", "n", path, overwrite=True)
    write_kv_text(words.word_count(lines), "word", "n", path, overwrite=True)
    return read_kv_lines(spark, path)


# -- word count --------------------------------------------------------------


def word_count_job(spark: SparkSession, input_folder: str, output: str) -> DataFrame:
    """Count words over every text file of ``input_folder`` and write them in byte order.

    Returns word, n and line as read back from ``output``.  Fails if
    ``output`` exists.
    """
    lines = read_text_folder(spark, input_folder, lf_only=True)
    write_sorted_kv_text(words.word_count(lines), "word", "n", output)
    written = read_kv_lines(spark, output)
    return written.select(
        F.regexp_extract("line", KV_LINE, 1).alias("word"),
        F.regexp_extract("line", KV_LINE, 2).cast("bigint").alias("n"),
        "line",
    )


# -- TF-IDF stages -----------------------------------------------------------

SHARDS = 3


def stage_one_rows(docs: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantined): shard, key, n for stage one, and ids with '_'.

    Ids holding '_' cannot be packed into ``term_id`` keys; their lines are
    set aside and not counted.
    """
    quarantined = docs.filter(F.col("doc_id").contains("_"))
    kept = docs.filter(~F.col("doc_id").contains("_"))
    tf = tfidf.term_frequency(segment_with_lexicon(kept, lexicon, keep=("doc_id",)))
    key = F.concat(F.col("term"), F.lit("_"), F.col("doc_id"))
    term_rows = tf.select(
        F.pmod(F.xxhash64(key), F.lit(SHARDS)).cast("int").alias("shard"), key.alias("key"), F.col("tf").alias("n")
    )
    size_row = kept.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(SHARDS).alias("shard"), F.lit("count").alias("key"), "n"
    )
    return term_rows.unionByName(size_row), quarantined


def write_stage_one(lines: DataFrame, lexicon: DataFrame, output: str) -> None:
    """Segment corpus lines and write term-document frequencies in shards 0-2, N in shard 3.

    Rejected lines and quarantined ids are written beside the output under
    ``_rejects`` and ``_quarantine``.
    """
    place = [c for c in ("file_name", "line_no") if c in lines.columns]
    parsed = corpus_src.parse_corpus_lines(lines)
    rows, quarantined = stage_one_rows(parsed.filter("is_valid").select(*place, "doc_id", "text"), lexicon)
    write_routed_kv_text(rows, "shard", "key", "n", output)
    write_table(parsed.filter(~F.col("is_valid")).select(*place, "value", "reason"), output + "_rejects")
    write_table(quarantined, output + "_quarantine")


def read_stage_one(spark: SparkSession, path: str) -> DataFrame:
    """shard, key, n of the lines that :func:`write_stage_one` wrote."""
    return spark.read.schema("value string, shard int").option("lineSep", "\n").text(path).select(
        "shard",
        F.regexp_extract("value", KV_LINE, 1).alias("key"),
        F.regexp_extract("value", KV_LINE, 2).cast("bigint").alias("n"),
    )


def tfidf_stage_one_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the first stage of the corpus table; return shard, key, n read back."""
    output = output or scratch_path(spark, "stage1")
    write_stage_one(corpus_plan.corpus_lines(spark, tables), read_table(spark, tables, "lexicon"), output)
    return read_stage_one(spark, output)


def tfidf_folder_job(spark: SparkSession, input_folder: str, lexicon: DataFrame, output: str) -> DataFrame:
    """TF-IDF of a folder of corpus text files in three stages, each reading the files of the one before.

    Stages one and two leave term-document frequencies and document
    frequencies under ``output``, stage three ``doc_id<TAB>entries`` lines;
    earlier output there is replaced.  Returns doc_id, line.
    """
    one, two, three = (f"{output.rstrip('/')}/stage{n}" for n in (1, 2, 3))
    write_stage_one(read_text_folder(spark, input_folder), lexicon, one)

    saved = read_stage_one(spark, one)
    # Ids hold no '_', so the last one ends the term.
    term_key = r"(?s)^(.*)_([^_]*)\z"
    tf = saved.filter(F.col("shard") < SHARDS).select(
        F.regexp_extract("key", term_key, 2).alias("doc_id"), F.regexp_extract("key", term_key, 1).alias("term"), F.col("n").alias("tf")
    )
    write_sorted_kv_text(tfidf.document_frequency(tf), "term", "df", two, overwrite=True)

    df = read_kv_lines(spark, two).select(
        F.regexp_extract("line", KV_LINE, 1).alias("term"), F.regexp_extract("line", KV_LINE, 2).cast("bigint").alias("df")
    )
    n_docs = saved.filter(F.col("shard") == SHARDS).select(F.col("n").alias("n_docs"))
    out = corpus_lines_out(tfidf.score(tfidf.term_stats(tf, df, n_docs)))
    write_text(out.select(F.col("line").alias("value")), three, overwrite=True)
    return read_kv_lines(spark, three).select(F.substring_index("line", "\t", 1).alias("doc_id"), "line")


def routed_sink(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Stage-one rows written by shard, each shard in key byte order.

    Returns shard, pos (1-based position of the line in its shard, in file
    order) and line.
    """
    output = output or scratch_path(spark, "routed")
    tfidf_stage_one_job(spark, tables, output)
    raw = spark.read.schema("value string, shard int").option("lineSep", "\n").text(output).select(
        "shard",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    placed = with_global_position(raw, ["shard", "_file", "_block", "_row"], "_g")
    first = placed.groupBy("shard").agg(F.min("_g").alias("_g0"))
    return placed.join(F.broadcast(first), "shard").select(
        "shard", (F.col("_g") - F.col("_g0") + 1).alias("pos"), "line"
    )


def saved_term_lines(stage_lines: DataFrame) -> DataFrame:
    """Parsed term lines of saved stage outputs, the size file skipped."""
    kept = stage_src.source_file_filter(stage_lines)
    return stage_src.parse_stage_lines(kept).filter(F.col("kind") == "tf")


def tfidf_stage_two_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per saved directory, write ``term<TAB>df`` lines sorted by term; return dir, term, df."""
    output = output or scratch_path(spark, "stage2")
    stage_lines = read_table(spark, tables, "stage_lines")
    df = stagestats.saved_df(stagestats.saved_tf(saved_term_lines(stage_lines)))
    return _save_document_frequencies(df, output)


def _save_document_frequencies(df: DataFrame, output: str) -> DataFrame:
    """Write (dir, term, df) as ``term<TAB>df`` lines in a folder per dir, replacing earlier output, and read them back."""
    ordered = df.repartitionByRange(F.col("dir"), F.col("term")).sortWithinPartitions("dir", "term")
    ordered.select("dir", F.concat("term", F.lit("\t"), F.col("df").cast("string")).alias("value")).write.mode(
        "overwrite"
    ).partitionBy("dir").text(output)
    back = df.sparkSession.read.schema("value string, dir string").option("lineSep", "\n").text(output).select(
        "dir",
        F.regexp_extract("value", KV_LINE, 1).alias("term"),
        F.regexp_extract("value", KV_LINE, 2).cast("bigint").alias("df"),
    )
    return back


def tfidf_stage_three_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per saved directory, write ``doc_id<TAB>entries`` lines; return dir, doc_id, line."""
    output = output or scratch_path(spark, "stage3")
    parsed = stage_src.parse_stage_lines(read_table(spark, tables, "stage_lines"))
    stats = stagestats.term_stats_join(parsed)
    return _save_scored_lines(stats, output)


def _save_scored_lines(stats: DataFrame, output: str) -> DataFrame:
    """Write ``doc_id<TAB>entries`` lines in a folder per dir, replacing earlier output, and read them back."""
    lines = stagestats.saved_lines(stats).select(
        "dir", "doc_id", F.concat("doc_id", F.lit("\t"), "line").alias("line")
    )
    lines.select("dir", F.col("line").alias("value")).write.mode("overwrite").partitionBy("dir").text(output)
    back = stats.sparkSession.read.schema("value string, dir string").option("lineSep", "\n").text(output)
    return back.select("dir", F.substring_index("value", "\t", 1).alias("doc_id"), F.col("value").alias("line"))


def tfidf_saved_folder_job(spark: SparkSession, saved: str, output: str) -> DataFrame:
    """Stages two and three over the first-stage folders under ``saved``, each a corpus of its own.

    Document frequencies go to ``<output>/df``, where stage three reads them, and
    scored lines to ``<output>/scored``.  Returns dir, doc_id, line.
    """
    lines = stage_src.read_saved_folders(spark, saved).withColumn("line_no", F.lit(None).cast("long"))
    tf = stage_table(stagestats.saved_tf(saved_term_lines(lines)), "saved-terms")
    frequencies = _save_document_frequencies(stagestats.saved_df(tf), f"{output.rstrip('/')}/df")
    # One row a folder.
    sizes = F.broadcast(stage_src.read_saved_sizes(spark, saved))
    return _save_scored_lines(tf.join(frequencies, ["dir", "term"]).join(sizes, "dir"), f"{output.rstrip('/')}/scored")


def corpus_lines_out(scored: DataFrame) -> DataFrame:
    """doc_id, line = doc_id, a tab and the formatted entries."""
    vectors = tfidf.tfidf_vectors(scored)
    return tfidf.format_vectors(vectors).select("doc_id", F.concat("doc_id", F.lit("\t"), "line").alias("line"))


def tfidf_corpus_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole TF-IDF in one job: validate, segment, score, write one line per document."""
    output = output or scratch_path(spark, "tfidf")
    lines = corpus_plan.corpus_lines(spark, tables)
    parsed = corpus_src.parse_corpus_lines(lines)
    write_table(parsed.filter(~F.col("is_valid")).select("file_name", "line_no", "value", "reason"), output + "_rejects")
    docs = parsed.filter("is_valid").select("file_name", "line_no", "doc_id", "text")
    tf = tfidf.term_frequency(segment_with_lexicon(docs, read_table(spark, tables, "lexicon"), keep=("doc_id",)))
    out = corpus_lines_out(tfidf.tfidf_scores(tf, tfidf.document_count(docs)))
    out.select(F.col("line").alias("value")).write.mode("overwrite").text(output)
    back = spark.read.option("lineSep", "\n").text(output)
    return back.select(F.substring_index("value", "\t", 1).alias("doc_id"), F.col("value").alias("line"))


# -- PageRank ----------------------------------------------------------------


def graph_text(df: DataFrame) -> DataFrame:
    """id, rank, links, line = id, a tab, the rank, then ' link' per link."""
    links_text = F.array_join(F.transform("links", lambda x: F.concat(F.lit(" "), x)), "")
    return df.withColumn("line", F.concat("id", F.lit("\t"), F.col("rank").cast("string"), links_text))


def _quarantine_rank_lines(lines: DataFrame, output: str) -> DataFrame:
    parsed = adjacency.parse_rank_lines(lines)
    write_table(parsed.filter(~F.col("is_valid")).select("file_name", "line_no", "value", "reason"), output + "_quarantine")
    return parsed.filter("is_valid").select("file_name", "line_no", "id", "rank", "links")


def read_graph_lines(spark: SparkSession, path: str) -> DataFrame:
    back = read_text_folder(spark, path, lf_only=True)
    head = F.split(F.substring_index("value", " ", 1), "\t")
    rest = F.split("value", " ")
    return back.select(
        F.get(head, 0).alias("id"),
        F.get(head, 1).cast("double").alias("rank"),
        F.array_sort(F.slice(rest, 2, F.size(rest))).alias("links"),
        F.col("value").alias("line"),
    )


def pagerank_step_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Quarantine bad lines, apply one update, write ``id<TAB>rank links``; fail if output exists."""
    output = output or scratch_path(spark, "pagerank")
    refuse_existing(spark, output)
    lines = _quarantine_rank_lines(graph_plan.rank_lines(spark, tables), output)
    step = graph_text(graph_ops.pagerank_step(lines))
    write_text(step.select(F.col("line").alias("value")), output)
    return read_graph_lines(spark, output)


def pagerank_iterate_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Iterate the update to its fixed point and write the final graph lines.

    The number of updates taken is written beside the output under ``_steps``.
    """
    output = output or scratch_path(spark, "pagerank-fixed")
    refuse_existing(spark, output)
    lines = _quarantine_rank_lines(graph_plan.rank_lines(spark, tables), output)
    it = RankIteration(lines)
    ranks, steps = it.converge()
    write_text(graph_text(it.with_links(ranks)).select(F.col("line").alias("value")), output)
    spark.range(1).select(F.lit(steps).alias("steps")).write.mode("overwrite").parquet(output + "_steps")
    return read_graph_lines(spark, output).select("id", "rank", "links")


def rank_refresh_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Apply link changes to a saved graph, correct its ranks and write its lines anew.

    Returns id, rank, old_rank (the highest on the page's saved lines).
    """
    output = output or scratch_path(spark, "refreshed-ranks")
    refuse_existing(spark, output)
    saved = _quarantine_rank_lines(read_table(spark, tables, "saved_graph"), output)
    old = saved.groupBy("id").agg(F.max("rank").alias("old_rank"))
    refresh = RankRefresh(changed_lines(saved, newest_changes(read_table(spark, tables, "graph_changes"))), old)
    ranks = stage_table(refresh.refreshed(), "refreshed-ranks")
    write_text(graph_text(refresh.with_links(ranks.select("id", "rank"))).select(F.col("line").alias("value")), output)
    return ranks.select("id", "rank", "old_rank")


# -- search ------------------------------------------------------------------


def corpus_search_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Answer a batch of searches with the ten best documents each, written as a table and returned."""
    queries, lexicon = read_table(spark, tables, "search_queries"), read_table(spark, tables, "lexicon")
    answers = search(queries, lexicon, corpus_plan.tfidf_scores(spark, tables))
    return write_table(answers, output or scratch_path(spark, "search-answers"))


# -- storage -----------------------------------------------------------------


def file_inventory_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the data-file inventory as a table and return it."""
    output = output or scratch_path(spark, "inventory")
    return write_table(file_inventory(read_table(spark, tables, "file_status")), output)


def small_file_merge_plan(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the plan of which small data files to merge as a table and return it."""
    output = output or scratch_path(spark, "merge-plan")
    return write_table(merge_plan(read_table(spark, tables, "file_status")), output)
