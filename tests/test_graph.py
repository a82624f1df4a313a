"""Adjacency parsing and PageRank on small graphs built here."""

import pytest
from pyspark.sql import functions as F

from lexigraph.operators import graph
from lexigraph.operators.iterate import RankIteration
from lexigraph.plans.graph import adjacency_scan
from lexigraph.sources.adjacency import graph_lines, strict_graph_lines, validate_rank_lines

LINE_SCHEMA = "file_name string, line_no bigint, value string"
FOUR = "A 0.25 B C D\nB 0.25 A D\nC 0.25 C\nD 0.25 B C\n"
EDGES = "A 0.6 B B X\nB 0.3\nC 0.1 A\nC 0.2 B\n"


def rank_lines(spark, text):
    return spark.createDataFrame([("g", i + 1, v) for i, v in enumerate(text.split("\n")[:-1])], LINE_SCHEMA)


def as_map(df, col="rank"):
    return {r.id: r[col] for r in df.collect()}


def test_validation_reasons(spark):
    df = rank_lines(spark, "\nA\nA n/a B\nA 0,25\nA 1.5E-5 B\nA\t2  C \n")
    got = [(r.line_no, r.reason) for r in validate_rank_lines(df).orderBy("line_no").collect()]
    assert got == [(1, "empty"), (2, "no rank"), (3, "bad rank"), (4, "bad rank"), (5, None), (6, None)]


def test_links_and_ranks_parse(spark):
    row = graph_lines(rank_lines(spark, "A\t2  C C A \n")).first()
    assert (row.id, row.rank, row.links) == ("A", 2.0, ["C", "C", "A"])


def test_strict_scan_names_the_bad_line(spark):
    with pytest.raises(Exception, match="g:2"):
        strict_graph_lines(rank_lines(spark, "A 1 B\nB x\n")).collect()


def test_strict_scan_reads_the_saved_graph(spark, tmp_path):
    rank_lines(spark, "A n/a B\n").write.parquet(str(tmp_path / "rank_lines.parquet"))
    rank_lines(spark, "A 1 B B\nB 2\n").write.parquet(str(tmp_path / "saved_graph.parquet"))
    rows = adjacency_scan(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.id, r.rank, r.links) for r in rows] == [(1, "A", 1.0, ["B", "B"]), (2, "B", 2.0, [])]


def test_first_step_edge_cases(spark):
    lines = graph_lines(rank_lines(spark, EDGES))
    step = graph.pagerank_step(lines).collect()
    ranks = {r.id: r.rank for r in step}
    assert ranks == pytest.approx({"A": 0.13, "B": 0.53, "C": 0.05, "X": 0.21})
    links = {r.id: r.links for r in step}
    assert links == {"A": ["B", "B", "X"], "B": [], "C": ["A", "B"], "X": []}


def test_nodes_and_degrees(spark):
    lines = graph_lines(rank_lines(spark, EDGES))
    got = {r.id: (r.n_lines, r.out_degree, r.in_degree, r.dead_end) for r in graph.graph_nodes(lines).collect()}
    assert got == {"A": (1, 3, 1, False), "B": (1, 0, 3, True), "C": (2, 2, 0, False), "X": (0, 0, 1, True)}


def test_dangling_loss_law(spark):
    lines = graph_lines(rank_lines(spark, EDGES))
    r = graph.dangling_rank_loss(lines).first()
    assert (r.nodes, r.dead_end_lines) == (4, 1)
    assert r.rank_out == pytest.approx(0.8 * (r.rank_in - r.rank_lost) + 0.05 * r.nodes)


def test_uniform_teleport_law(spark):
    lines = graph_lines(rank_lines(spark, EDGES))
    total = graph.pagerank_step(lines, teleport=None).agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(0.8 * 0.9 + 0.2)


def test_two_steps_and_fixed_point(spark):
    it = RankIteration(graph_lines(rank_lines(spark, FOUR)))
    assert as_map(it.run_steps(1)) == pytest.approx({"A": 0.15, "B": 0.216667, "C": 0.416667, "D": 0.216667}, abs=1e-6)
    it = RankIteration(graph_lines(rank_lines(spark, FOUR)))
    assert as_map(it.run_steps(2)) == pytest.approx({"A": 0.136667, "B": 0.176667, "C": 0.51, "D": 0.176667}, abs=1e-6)
    ranks, steps = RankIteration(graph_lines(rank_lines(spark, FOUR))).converge()
    expected = {"A": 15 / 148, "B": 19 / 148, "C": 95 / 148, "D": 19 / 148}
    got = as_map(ranks)
    assert all(abs(got[k] - v) <= 1e-6 * v for k, v in expected.items())
    assert steps > 2


def test_node_level_steps_match_repeated_single_steps(spark):
    lines = graph_lines(rank_lines(spark, EDGES + "X 0.5 A C\n"))
    it = RankIteration(lines, partitions=3)
    ranks = as_map(it.run_steps(3))
    # Re-derive by hand: merge lines per node, then apply the update twice.
    r = as_map(graph.pagerank_step(lines))
    links = {"A": ["B", "B", "X"], "B": [], "C": ["A", "B"], "X": ["A", "C"]}
    for _ in range(2):
        inflow = {k: 0.0 for k in r}
        for u, ls in links.items():
            for v in ls:
                inflow[v] += r[u] / len(ls)
        r = {k: 0.8 * inflow[k] + 0.05 for k in r}
    assert ranks == pytest.approx(r)


def test_hubs_are_salted_and_plans_grow_evenly(spark):
    text = "H 1.0 " + " ".join(f"n{i}" for i in range(40)) + "\n" + "".join(f"n{i} 0.1 H n{(i + 1) % 40}\n" for i in range(40))
    lines = graph_lines(rank_lines(spark, text))
    split = RankIteration(lines, partitions=4, links_per_salt=4)
    assert split.nodes.where("id = 'H'").first().salts == 10
    inflow, leaves = split.first_inflow(), []
    for _ in range(10):
        inflow = split.step(inflow)
        leaves.append(inflow._jdf.queryExecution().optimizedPlan().collectLeaves().size())
    assert {b - a for a, b in zip(leaves, leaves[1:])} == {leaves[1] - leaves[0]}
    plain = RankIteration(lines, partitions=4)
    assert as_map(split.run_steps(10)) == pytest.approx(as_map(plain.run_steps(10)))


def test_history_changes_shrink(spark):
    it = RankIteration(graph_lines(rank_lines(spark, FOUR)))
    rows = sorted(it.history(8).collect(), key=lambda r: r.step)
    assert [r.step for r in rows] == list(range(1, 9))
    for prev, cur in zip(rows[1:], rows[2:]):
        assert cur.l1_change <= 0.8 * prev.l1_change + 1e-12


def test_history_brings_old_and_new_ranks_together_without_a_join(spark):
    # A hub with more links than one salt takes, a dead end and a page without a line of its own.
    given = [("hub", 2.0, ["a", "b", "c", "c", "hub"]), ("a", 1.0, ["hub"]), ("b", 0.5, [])]
    it = RankIteration(spark.createDataFrame(given, "id string, rank double, links array<string>"), links_per_salt=2)
    plan = it._next_ranks(it.nodes.select("node", F.lit(1.0).alias("rank"), "salts"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
    ranks, expected = {"hub": 2.0, "a": 1.0, "b": 0.5, "c": 0.0}, []
    for step in range(1, 6):
        new = dict.fromkeys(ranks, 0.05)
        for page, _, links in given:
            for target in links:
                new[target] += 0.8 * ranks[page] / len(links)
        expected.append((step, sum(new.values()), sum(abs(new[p] - ranks[p]) for p in ranks)))
        ranks = new
    found = sorted(map(tuple, it.history(5).collect()))
    assert [pytest.approx(row) for row in expected] == found


def test_history_of_an_empty_graph(spark):
    it = RankIteration(spark.createDataFrame([], "id string, rank double, links array<string>"))
    assert sorted(map(tuple, it.history(2).collect())) == [(1, 0.0, 0.0), (2, 0.0, 0.0)]


def test_single_pattern_validity_matches_field_checks(spark, sf001, odd):
    for tables in (sf001, odd):
        raw = spark.read.parquet(f"{tables}/rank_lines.parquet")
        by_fields = {(r.file_name, r.line_no) for r in validate_rank_lines(raw).filter("is_valid").collect()}
        by_pattern = {(r.file_name, r.line_no) for r in graph_lines(raw).collect()}
        assert by_fields == by_pattern
    odd_lines = spark.createDataFrame(
        [("g", 1, "A\t-.5e+3\n"), ("g", 2, "A 1. B"), ("g", 3, "A 1.5E"), ("g", 4, "A +1\fB"), ("g", 5, " A 2 ")], LINE_SCHEMA
    )
    assert {r.line_no for r in graph_lines(odd_lines).collect()} == {
        r.line_no for r in validate_rank_lines(odd_lines).filter("is_valid").collect()
    }


def _numpy_fixed_point(lines_rows, uniform):
    import numpy as np

    ids = sorted({r.id for r in lines_rows} | {l for r in lines_rows for l in r.links})
    index = {v: i for i, v in enumerate(ids)}
    links = {}
    for r in lines_rows:
        links.setdefault(r.id, []).extend(r.links)
    n = len(ids)
    c = 0.2 / n if uniform else 0.05
    rank = np.full(n, 1.0 / n)
    for _ in range(400):
        nxt = np.full(n, c)
        for u, ls in links.items():
            if ls:
                share = 0.8 * rank[index[u]] / len(ls)
                for v in ls:
                    nxt[index[v]] += share
        rank = nxt
    return {v: rank[i] for v, i in index.items()}


@pytest.mark.parametrize("uniform", [False, True])
def test_fixed_point_against_power_iteration(spark, sf001, uniform):
    lines = graph_lines(spark.read.parquet(f"{sf001}/rank_lines.parquet"))
    expected = _numpy_fixed_point(lines.collect(), uniform)
    it = RankIteration(lines, teleport=None if uniform else 0.25)
    ranks, steps = it.converge()
    got = as_map(ranks)
    assert set(got) == set(expected)
    worst = max(abs(got[k] - v) / v for k, v in expected.items())
    assert worst <= 1e-6, (worst, steps)


def test_top_pages_and_iterate_job_reach_the_fixed_point(spark, sf001, tmp_out):
    from lexigraph.plans import graph as graph_plan
    from lexigraph.plans import jobs

    expected = _numpy_fixed_point(graph_lines(spark.read.parquet(f"{sf001}/rank_lines.parquet")).collect(), False)
    best = sorted(expected, key=lambda v: (-expected[v], v))[:100]
    top = graph_plan.top_ranked_pages(spark, sf001).orderBy("rank_pos").collect()
    assert all(abs(r.rank - expected[v]) <= 1e-6 * expected[v] for r, v in zip(top, best)) and len(top) == 100
    written = as_map(jobs.pagerank_iterate_job(spark, sf001, tmp_out).select("id", "rank"))
    assert max(abs(written[v] - r) / r for v, r in expected.items()) <= 1e-6


def test_strict_lines_fail_whichever_columns_are_read(spark):
    lines = rank_lines(spark, "A 0.5 B\nB n/a A\n")
    for read in (lambda d: d.count(), lambda d: d.select("rank").collect()):
        with pytest.raises(Exception, match="malformed adjacency line"):
            read(strict_graph_lines(lines))


def test_a_line_separator_after_the_rank_is_no_part_of_it(spark):
    lines = spark.createDataFrame([("g", 1, "A 0.5\u2028"), ("g", 2, "A 0.5")], LINE_SCHEMA)
    assert {r.line_no: r.is_valid for r in validate_rank_lines(lines).collect()} == {1: False, 2: True}
    assert [r.line_no for r in graph_lines(lines).collect()] == [2]


def test_components_follow_chains_and_hubs(spark):
    from lexigraph.operators.components import connected_components

    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(8, 60)] + [(3, 50)]
    edges = spark.createDataFrame([*chain, *hub, (200, 200), (7, 8), (None, 1)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 3 for i in [3, *range(7, 60)]}, 200: 200}
