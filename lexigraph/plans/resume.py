"""TF-IDF over a corpus, and repeated rank updates, as restartable stages.

Stages run in order: term frequencies, corpus size, document frequencies,
final lines.  Each stage writes into ``<root>/<stage>-<fingerprint>``,
where the fingerprint covers the paths, sizes and modification times of
the input files.  A stage counts as done once a row under ``<root>/done``
says so, which is written after its output; a folder without that row may
hold partial output and is written again.  Changed input gets new folders, so output of an
older input is never mixed in.  Rerunning after a stop at any point
therefore redoes exactly the unfinished stages and ends with the lines of
an uninterrupted run, written once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import tfidf
from lexigraph.operators.graph import pagerank_step
from lexigraph.operators.segment import segment_with_lexicon
from lexigraph.plans.jobs import corpus_lines_out, graph_text, read_graph_lines
from lexigraph.session import read_table, scratch_path
from lexigraph.sources import corpus as corpus_src
from lexigraph.sources.adjacency import parse_rank_lines
from lexigraph.sources.lines import distinct_lines
from lexigraph.sources.tables import is_done, mark_done, write_table
from lexigraph.sources.textfiles import read_text_folder, write_text

STAGES = ("tf", "ndocs", "df", "final")


class StopAfter(Exception):
    """Raised on request after a stage commits, to rehearse a restart."""


def input_fingerprint(frames: list[DataFrame]) -> str:
    """A digest of every input file's path, size and modification time."""
    fields = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    sums = [
        df.select(*fields).distinct().agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
        for df in frames
    ]
    return hashlib.sha256(repr([tuple(map(str, s)) for s in sums]).encode("utf-8")).hexdigest()[:16]


def tfidf_resumable(
    spark: SparkSession,
    corpus_lines: DataFrame,
    lexicon: DataFrame,
    root: str,
    stop_after: str | None = None,
) -> DataFrame:
    """Run or resume the staged TF-IDF job under ``root``; return doc_id, line."""
    fp = input_fingerprint([corpus_lines, lexicon])
    folder = {s: f"{root.rstrip('/')}/{s}-{fp}" for s in STAGES}
    docs = corpus_src.corpus_documents(distinct_lines(corpus_lines))

    def run(stage: str, build) -> None:
        if not is_done(spark, root, f"{stage}-{fp}"):
            build().write.mode("overwrite").parquet(folder[stage])
            mark_done(spark, root, f"{stage}-{fp}")
        if stop_after == stage:
            raise StopAfter(stage)

    run("tf", lambda: tfidf.term_frequency(segment_with_lexicon(docs, lexicon, keep=("doc_id",))))
    run("ndocs", lambda: tfidf.document_count(docs))
    tf = spark.read.parquet(folder["tf"])
    run("df", lambda: tfidf.document_frequency(tf))
    df = spark.read.parquet(folder["df"])
    n = spark.read.parquet(folder["ndocs"])

    def final() -> DataFrame:
        stats = tfidf.term_stats(tf, df, n)
        return corpus_lines_out(tfidf.score(stats))

    run("final", final)
    return spark.read.parquet(folder["final"]).select("doc_id", "line")


def tfidf_resume_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The staged TF-IDF job over the corpus and lexicon tables."""
    root = root or scratch_path(spark, "tfidf-stages")
    return tfidf_resumable(spark, read_table(spark, tables, "corpus_lines"), read_table(spark, tables, "lexicon"), root)


def pagerank_folder_job(spark: SparkSession, input_folder: str, root: str, steps: int = 10) -> DataFrame:
    """Update the ranks of a folder of graph files ``steps`` times; return id, rank, links.

    Every update reads the graph lines that the one before wrote and writes
    its own under ``root``, with invalid lines in a quarantine table beside
    them.  Started again after a stop, the job goes on from the last update
    that was completed for the same input files.
    """
    fp = input_fingerprint([spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(input_folder)])
    folder, lf_only = input_folder, False
    for number in range(1, steps + 1):
        step = f"ranks-{number:03d}-{fp}"
        target = f"{root.rstrip('/')}/{step}"
        if not is_done(spark, root, step):
            parsed = parse_rank_lines(read_text_folder(spark, folder, lf_only=lf_only))
            write_table(parsed.filter(~F.col("is_valid")).select("file_name", "value", "reason"), target + "_quarantine")
            ranks = pagerank_step(parsed.filter("is_valid").select("id", "rank", "links"))
            write_text(graph_text(ranks).select(F.col("line").alias("value")), target, overwrite=True)
            mark_done(spark, root, step)
        folder, lf_only = target, True
    return read_graph_lines(spark, folder).select("id", "rank", "links")
