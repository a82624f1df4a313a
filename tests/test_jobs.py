"""File jobs and sinks: round trips through files written here."""

import os

import pytest
from pyspark.sql import functions as F

from lexigraph.plans import jobs
from lexigraph.operators.graph import pagerank_step
from lexigraph.operators.storage import merge_plan
from lexigraph.plans.resume import StopAfter, pagerank_folder_job, tfidf_resumable
from lexigraph.sources.textfiles import read_text_folder, relative_path, write_kv_text

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def write_files(root, files):
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


def test_text_folder_line_ends_and_bom(spark, tmp_path):
    root = str(tmp_path / "tree")
    write_files(root, {"a.txt": "﻿first\nx\r\ny\rz\n\n".encode(), "sub/b c.txt": b"one\r\ntwo\rthree"})
    got = sorted((r.file_name, r.value) for r in read_text_folder(spark, root).collect())
    assert got == sorted(
        [("a.txt", "﻿first"), ("a.txt", "x"), ("a.txt", "y"), ("a.txt", "z"), ("a.txt", ""),
         ("sub/b c.txt", "one"), ("sub/b c.txt", "two"), ("sub/b c.txt", "three")]
    )
    lf = sorted(r.value for r in read_text_folder(spark, root, lf_only=True).collect())
    assert "x\r" in lf and "y\rz" in lf


def test_kv_sink_refuses_existing_path(spark, tmp_path):
    path = str(tmp_path / "kv")
    df = spark.createDataFrame([("a\tb", 2), ("c\r", 1)], "word string, n bigint")
    write_kv_text(df, "word", "n", path)
    with pytest.raises(Exception, match="(?i)already exists"):
        write_kv_text(df.limit(1), "word", "n", path)
    got = sorted(r.line for r in jobs.read_kv_lines(spark, path).collect())
    assert got == ["a\tb\t2", "c\r\t1"]


def test_overwrite_leaves_only_new_lines(spark, tmp_path):
    path = str(tmp_path / "ow")
    write_kv_text(spark.createDataFrame([("old", 1)] * 1, "word string, n bigint"), "word", "n", path, overwrite=True)
    write_kv_text(spark.createDataFrame([("new", 2)], "word string, n bigint"), "word", "n", path, overwrite=True)
    assert [r.line for r in jobs.read_kv_lines(spark, path).collect()] == ["new\t2"]


def test_word_count_job_sorted_output(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_files(root, {"a.txt": "b a\r\n10 2\n".encode(), "b/c.txt": "é B  a\n".encode()})
    got = jobs.word_count_job(spark, root, out).collect()
    assert {(r.word, r.n) for r in got} == {("b", 1), ("a\r", 1), ("10", 1), ("2", 1), ("é", 1), ("B", 1), ("", 1), ("a", 1)}
    # Part files in name order hold the lines in byte order of the word.
    text = b"".join(open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    keys = [line.split(b"\t")[0] for line in text.split(b"\n") if line]
    assert keys == sorted(keys)
    with pytest.raises(Exception):
        jobs.word_count_job(spark, root, out)


def test_resume_after_stops_matches_uninterrupted_run(spark, tmp_path, sf001):
    corpus = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    clean = {r.doc_id: r.line for r in tfidf_resumable(spark, corpus, lexicon, str(tmp_path / "once")).collect()}
    root = str(tmp_path / "resumed")
    for stage in ("tf", "ndocs", "df"):
        with pytest.raises(StopAfter):
            tfidf_resumable(spark, corpus, lexicon, root, stop_after=stage)
    # Made-up partial output of the last stage: files without a commit marker.
    final = [d for d in os.listdir(root) if d.startswith("df-")][0].replace("df-", "final-")
    os.makedirs(os.path.join(root, final))
    with open(os.path.join(root, final, "part-00000-junk.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    resumed = tfidf_resumable(spark, corpus, lexicon, root).collect()
    assert {r.doc_id: r.line for r in resumed} == clean
    assert len(resumed) == len(clean)


def test_pagerank_job_line_form(spark, tmp_path):
    rows = [("g", 1, "A 0.6 B B X"), ("g", 2, "B 0.3"), ("g", 3, "C 0.1 A"), ("g", 4, "C 0.2 B"), ("g", 5, "bad x")]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(os.path.join(folder, "rank_lines.parquet"))
    out = str(tmp_path / "pr")
    got = {r.id: r for r in jobs.pagerank_step_job(spark, folder, out).collect()}
    assert got["A"].line.startswith("A\t") and got["A"].line.endswith(" B B X")
    assert abs(float(got["A"].line.split("\t")[1].split(" ")[0]) - 0.13) < 1e-9
    assert got["B"].links == [] and got["C"].links == ["A", "B"]
    quarantined = spark.read.parquet(out + "_quarantine").collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(5, "bad rank")]


def test_tree_inventory_leaves_out_markers_hidden_and_empty(spark, tmp_path):
    from lexigraph.sources.textfiles import list_data_files

    root = str(tmp_path / "tree")
    write_files(root, {"wc.txt": b"a b a\nA  b, \n\n   \n c\td\n", "sub/x.txt": b"one\r\ntwo\rthree", "empty.txt": b"",
                       "_SUCCESS": b"", ".h": b"hidden"})
    got = sorted((r.name, r.length) for r in list_data_files(spark, root).collect())
    assert got == [("wc.txt", 23), ("x.txt", 14)]
    assert sorted(r.value for r in read_text_folder(spark, root + "/sub").collect()) == ["one", "three", "two"]


def test_routed_shards_are_in_key_byte_order(spark, sf001, tmp_path):
    rows = jobs.routed_sink(spark, sf001, str(tmp_path / "routed")).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append((r.pos, r.line))
    assert [line for _, line in by_shard[3]] and all(line.startswith("count\t") for _, line in by_shard[3])
    assert set(by_shard) <= {0, 1, 2, 3}
    for shard, entries in by_shard.items():
        entries.sort()
        assert [p for p, _ in entries] == list(range(1, len(entries) + 1))
        keys = [line.rsplit("\t", 1)[0].encode("utf-8") for _, line in entries]
        assert keys == sorted(keys)


def test_relative_paths_of_any_scheme(spark):
    cases = [
        ("s3a://bucket/in", "s3a://bucket/in/a/b c.txt"),
        ("hdfs:///in/", "hdfs://name:8020/in/a/b c.txt"),
        ("/in", "file:///in/a/b c.txt"),
        ("in", "hdfs://name/user/me/in/a/b c.txt"),
        (os.path.join("x", "..", "in"), f"file://{os.getcwd()}/in/a/b c.txt"),
    ]
    for folder, path in cases:
        row = spark.createDataFrame([(path,)], "path string").select(relative_path(folder, F.col("path"))).first()
        assert row[0] == "a/b c.txt", folder


def test_refused_run_changes_nothing_and_failed_run_can_be_repeated(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "pr")
    spark.createDataFrame([("g", 1, "A 1 B"), ("g", 2, "bad x")], LINE_SCHEMA).write.parquet(folder + "/rank_lines.parquet")
    # An empty folder, as a failed write leaves it behind.
    os.makedirs(out)
    assert jobs.pagerank_step_job(spark, folder, out).count() == 2
    other = str(tmp_path / "other")
    spark.createDataFrame([("g", 9, "worse")], LINE_SCHEMA).write.parquet(other + "/rank_lines.parquet")
    with pytest.raises(FileExistsError):
        jobs.pagerank_step_job(spark, other, out)
    assert [r.line_no for r in spark.read.parquet(out + "_quarantine").collect()] == [2]


def test_tfidf_stages_read_each_others_files(spark, tmp_path, sf001):
    # Made-up corpus lines: a rejected line, an id with '_', an id on two lines, CRLF and CR line ends.
    words = [r.word for r in spark.read.parquet(f"{sf001}/lexicon.parquet").where("kind = 'word' and length(trim(word)) = 2").limit(4).collect()]
    a, b, c, d = (w.strip() for w in words)
    lines = [f"1\t{a}{b}{a}", "no tab", f"x_1\t{c}", f"2\t{b}{c}", f"1\t{d}", f"3\t{b}"]
    root, tables = str(tmp_path / "in"), str(tmp_path / "tables")
    write_files(root, {"a.txt": "\r\n".join(lines[:3]).encode(), "b/c.txt": "\r".join(lines[3:]).encode()})
    kept = [("f", i, v, None) for i, v in enumerate(lines) if not v.startswith("x_")]
    spark.createDataFrame(kept, LINE_SCHEMA + ", loaded_at timestamp").write.parquet(tables + "/corpus_lines.parquet")
    lexicon = spark.read.parquet(f"{sf001}/lexicon.parquet")
    lexicon.write.parquet(tables + "/lexicon.parquet")
    out = str(tmp_path / "out")
    for _ in range(2):  # earlier output is replaced
        got = jobs.tfidf_folder_job(spark, root, lexicon, out).collect()
    expected = jobs.tfidf_corpus_job(spark, tables).collect()
    assert got and sorted(got) == sorted((r.doc_id, r.line) for r in expected)


def test_rank_updates_read_their_own_output_and_resume(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_files(root, {"g0": b"A 0.6 B B X\nbad x\nB 0.3", "g1": b"C 0.1 A\r\nC 0.2 B\n"})
    lines = spark.createDataFrame(
        [("A", 0.6, ["B", "B", "X"]), ("B", 0.3, []), ("C", 0.1, ["A"]), ("C", 0.2, ["B"])], "id string, rank double, links array<string>"
    )
    pagerank_folder_job(spark, root, out, steps=1)
    first = [d for d in os.listdir(out) if d.startswith("ranks-001") and not d.endswith("_quarantine")]
    written = os.stat(os.path.join(out, first[0])).st_mtime_ns
    got = {r.id: r for r in pagerank_folder_job(spark, root, out, steps=3).collect()}
    assert os.stat(os.path.join(out, first[0])).st_mtime_ns == written
    for _ in range(3):
        lines = spark.createDataFrame(pagerank_step(lines).collect(), lines.schema)
    assert {r.id: sorted(r.links) for r in lines.collect()} == {i: r.links for i, r in got.items()}
    assert all(abs(got[r.id].rank - r.rank) < 1e-12 for r in lines.collect())


def test_merge_plan_bounds(spark, sf001):
    status = spark.read.parquet(f"{sf001}/file_status.parquet")
    plan = merge_plan(status).join(status.select("path", "block_size"), "path").toPandas()
    small = status.where("not is_dir and length > 0 and length < block_size and not path rlike '(^|/)[_.]'")
    assert len(plan) == small.count() and plan["path"].is_unique
    assert (plan["target_length"] <= plan["block_size"]).all()
    assert (plan.groupby("target")["length"].transform("sum") == plan["target_length"]).all()
    name = plan["path"].str.rpartition("/")
    plan["group"] = name[0] + "|" + name[2].map(lambda n: n.rpartition(".")[2] if "." in n else "") + "|" + plan["block_size"].astype(str)
    assert (plan.groupby("target")["group"].nunique() == 1).all()
    for _, files in plan.groupby("group"):
        total, block = files["length"].sum(), files["block_size"].iloc[0]
        assert files["target"].nunique() <= (1 if total <= block else 2 * total / block + 1)
