"""Operators that decide about rows: duplicates, mixing, lines, archives and URL rules."""

import base64
import hashlib
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexigraph.llm import embedding_dedup, exact_dedup, line_dedup, mixing, simhash, url_filter, warc

DOCS = "doc_id long, text string, source string, row string, digest string"


def documents(spark, rows):
    """Rows of (doc_id, text, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "mine", "mine") for r in rows], DOCS)


def groups(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


ODD = [(1, "a b", "s"), (5, "a b", "s"), (5, "a b", "s"), (None, "a b", None), (2, None, "t"), (3, "", "t"), (4, "x" * 100_000, None)]


def test_exact_duplicates(spark):
    docs = documents(spark, ODD)
    got = sorted((str(r.id), str(r.keep_id), r.group_size) for r in exact_dedup.exact_duplicates(docs).collect())
    assert got == sorted([("1", "5", 4), ("5", "5", 4), ("5", "5", 4), ("None", "5", 4), ("2", "3", 2), ("3", "3", 2), ("4", "4", 1)])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0 == exact_dedup.drop_exact_duplicates(docs.limit(0)).count()


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    cut = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(c, 42) for c in cut]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_links_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    seeds = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    values = {0, (1 << 64) - 1, 1 << 63} | {s ^ sum(1 << int(b) for b in rng.permutation(64)[:k]) for s in seeds for k in range(7)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = [(r.a, r.b) for r in simhash.linked_fingerprints(spark.createDataFrame(signed, "simhash long")).collect()]
    wanted = {(a, b) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}
    assert len(found) == len(set(found)) and set(found) == wanted
    for text in [None, "", "One", "one TWO  three\tfour\nfive", "Ünï ÇA " * 30]:
        assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_fingerprint_variants_are_not_broadcast(spark, tmp_out):
    spark.range(1000).select(F.xxhash64("id").alias("simhash")).write.parquet(tmp_out)
    links = simhash.linked_fingerprints(spark.read.parquet(tmp_out))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates(spark):
    base = " ".join(f"word{i}" for i in range(3000))
    rows = [(9, base, "s"), (7, base + " more", "s"), (8, base.upper(), "s"), *ODD]
    docs = documents(spark, rows)
    got = {r.id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert [got[i] for i in (7, 8, 9, 1, 5, None, 2, 3, 4)] == [7, 7, 7, 1, 1, 1, 2, 2, 4]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 37 + 1), f"s{i % 5}" if i % 7 else None) for i in range(600)] + [(None, None, "s1"), (3, "w", "s3")]
    docs = documents(spark, rows)
    got = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    total, taken = sum(r.size for r in got), Counter()
    for r in got:
        taken[r.source, r.target, r.source_size] += r.taken
        assert r.taken <= 2 * r.size
    assert sum(t for _, t, _ in taken) == pytest.approx(1.5 * total)
    assert all(abs(n - target) <= 5 and target <= 2 * size for (_, target, size), n in taken.items())
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert copies == +Counter({i: sum(r.copies for r in got if r.id == i) for i in {r.id for r in got}})
    assert mixing.mix(docs.limit(0)).count() == 0 == mixing.mixed_documents(docs.limit(0)).count()


def test_boilerplate_goes_and_texts_stay(spark):
    rows = [(i, "site.org", f"menu\n\nstory {i}\nfooter\nmenu") for i in range(20)] + [(20, "tiny.org", "menu"), (21, None, "menu"), (22, "site.org", None)]
    pages = spark.createDataFrame(rows, "page_id long, host string, text string").withColumn("lines", F.lit(1))
    got = {r.id: r for r in line_dedup.drop_boilerplate_lines(pages, "page_id", F.col("host"), F.col("text")).collect()}
    assert got[3].text == "\nstory 3" and (got[3].n_lines, got[3].n_dropped) == (4, 3)
    assert (got[20].text, got[21].text, got[22].text) == ("menu", "menu", "")
    assert line_dedup.drop_boilerplate_lines(pages.limit(0), "page_id", F.col("host"), F.col("text")).count() == 0


def test_archive_round_trip(spark, tmp_out):
    html = ["<p>same</p>", "<p>same</p>", None, "", "é" * 50_000, "PK*M\x18 <b>odd\r\n\r\n</b>", "<p>same</p>"]
    rows = [(10 - i, f"http://a.org/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)] + [(None, "u", "<p>null id</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit("mine"))
    many = pages.unionByName(spark.range(100, 400).selectExpr("id page_id", "'http://b.org' url", "concat('<html><body>page ', id) html", "'' payload"))
    for name, table in (("few", pages), ("many", many), ("none", pages.limit(0))):
        warc.write_warc(table, f"{tmp_out}-{name}")
        got = warc.read_warc(spark, f"{tmp_out}-{name}").collect()
        wanted = {r.page_id: r.html or "" for r in table.collect()}
        first = defaultdict(lambda: 1 << 60)
        for i, h in wanted.items():
            first[h] = min(first[h], 1 << 59 if i is None else i)
        assert len(got) == len(wanted)
        for r in got:
            text = wanted[r.page_id]
            assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode() and r.payload_bytes == len(text.encode())
            response = r.page_id is None or first[text] == r.page_id
            assert (r.record_type, r.refers_to) == (("response", None) if response else ("revisit", first[text]))
            assert bytes(r.payload).decode() == (text if response else "")


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("b.com", "", "block")]
    urls = ["http://www.A.com/x/1?q", "https://m.a.com/x/", "a.com/x/", "http://ba.com/x/", "x://b.com?y", None, "http://c.net#/x/", "http://b.com/" + "y" * 99_999]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("mine"))
    judge = url_filter.url_judge(spark, rules)
    judged = table.select("page_id", judge(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))).alias("j"))
    got = [(r.j.rule, r.j.verdict) for r in judged.orderBy("page_id").collect()]
    assert got == [("www.a.com/x/", "allow"), ("a.com/x/", "block"), (None, "allow"), ("com/", "allow"), ("b.com", "block"), (None, "allow"), (None, "allow"), ("b.com", "block")]
    none = url_filter.url_judge(spark, [])
    assert table.select(none(F.col("url"), F.col("url")).alias("j")).where("j.verdict != 'allow'").count() == 0


@pytest.mark.parametrize("shard", [8000, 60])
def test_vector_links_equal_brute_force(spark, shard):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 24))
    near = [base[0] + rng.standard_normal(24) * 0.07 for _ in range(90)] + [base[i] * 3 for i in range(1, 9)] + [base[20]] * 4
    rows = [(i, [float(x) for x in v], i % 2 if i < 150 else 0) for i, v in enumerate([*base, *near])]
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, [], 1), (905, rows[0][1], None), (906, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit("mine"))
    got = {r.id: r for r in embedding_dedup.near_duplicate_vectors(table, shard=shard).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 900]
    links = [(a, b) for a, v, k in usable for b, w, m in usable if a < b and k == m and v @ w >= 0.98]
    root, degree = groups([r[0] for r in rows], links), Counter(x for pair in links for x in pair)
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values())
    assert all(r.n_links <= degree[i] for i, r in got.items()) and found >= 0.98 * 2 * len(links)
    assert {i: r.component_id for i, r in got.items()} == root and all(r.kept == (i == root[i]) for i, r in got.items())


def test_uneven_differences_are_found_across_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "RECALL", 1.01)  # no search but the full one is good enough
    rng = np.random.default_rng(3)
    spread = 1 / np.arange(1, 257)
    base = rng.standard_normal((400, 256)) * spread
    vectors = np.concatenate((base, base + rng.standard_normal(base.shape) * spread * 0.17))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.id: r.n_links for r in embedding_dedup.near_duplicate_vectors(table, shard=60).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [got[i] for i in range(len(vectors))] == ((unit @ unit.T >= 0.98).sum(1) - 1).tolist()


def test_audit_sees_rare_links_beside_a_dense_group(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((1000, 32))
    dense = base[0] + rng.standard_normal((40, 32)) * 0.01
    # 40 vectors that all found each other, and 20 pairs of which only one side found the other.
    vectors = np.concatenate((dense, base[1:], base[1:21] * [1.01] + 0.001))
    rows = [(i, v.tolist(), 0, 1) for i, v in enumerate(vectors)]
    distinct = spark.createDataFrame(rows, "node long, vector array<double>, label int, copies long")
    counts = [(i, 39 if i < 40 else int(i >= len(vectors) - 20), i < 60 or i >= len(vectors) - 20) for i in range(len(vectors))]
    links = spark.createDataFrame(counts, "node long, links long, linked boolean")
    assert embedding_dedup.audit_recall(distinct, links, 0.98) == pytest.approx(60 / 80)


def test_no_vectors_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(table).count() == 0


def test_boilerplate_equals_a_plain_count(spark):
    rng = np.random.default_rng(5)
    pool = ["menu", " menu ", "footer\r", "\t", "", " ", *[f"line {i}" for i in range(40)]]
    rows = [(i, f"h{i % 7 % 5}", "\n".join(rng.choice(pool, 6, p=[0.1, 0.05, 0.1, 0.05, 0.05, 0.05, *[0.015] * 40]))) for i in range(60)]
    rows += [(100, "twin", "one\ntwo"), (101, "twin", "one\ntwo"), (102, None, "menu"), (103, "h1", None)]
    white = " \t\n\v\f\r"
    got = line_dedup.drop_boilerplate_lines(spark.createDataFrame(rows, "page_id long, host string, text string"), "page_id", F.col("host"), F.col("text"))
    texts = {r.id: r.text for r in got.collect()}
    for i, host, text in rows:
        site = [t or "" for _, h, t in rows if h == host]
        kept = []
        for line in (text or "").split("\n"):
            on = [t for t in site if line.strip(white) in {x.strip(white) for x in t.split("\n")}]
            if not (host and line.strip(white) and len(set(on)) > 1 and len(on) > 0.2 * len(site)):
                kept.append(line)
        assert texts[i] == "\n".join(kept), i


def test_empty_documents_are_not_repeated_beyond_the_limit(spark):
    rows = [(i, "w " * (i % 5), "s") for i in range(400)] + [(400 + i, "w " * 50, "t") for i in range(400)]
    got = mixing.mix(documents(spark, rows), weights=(1.0, 3.0)).collect()
    assert max(r.copies for r in got) <= 2 and any(r.size == 0 for r in got)


def test_hosts_of_many_labels(spark):
    index, count = url_filter.index_bytes([("a.com", "/x", "block"), ("com", "", "allow")])
    with tempfile.NamedTemporaryFile() as file:
        file.write(index)
        file.flush()
        rules = url_filter.RuleIndex(file.name, count)
        assert rules.decide(["b." * 20_000 + "a.com", "ba.com", "m"], ["/x/y", "/x", ""]) == (["a.com/x", "com", None], ["block", "allow", "allow"])
