"""Personalised ranks and refreshed ranks, against numpy."""

import numpy as np
import pytest

from lexigraph.operators.iterate import RankIteration
from lexigraph.operators.refresh import RankRefresh, changed_lines, newest_changes
from lexigraph.operators.seeded import SeededRanks
from lexigraph.plans import graph, jobs

LINES = "id string, rank double, links array<string>"


def solve(lines, teleport):
    """Ranks at the fixed point r = teleport(id) + 0.8 * shares, by solving the linear system."""
    links = {}
    for id_, _, out in lines:
        links.setdefault(id_, []).extend(out)
    ids = sorted({*links, *(t for out in links.values() for t in out)})
    at = {id_: i for i, id_ in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for id_, out in links.items():
        for t in out:
            w[at[t], at[id_]] += 1 / len(out)
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.8 * w, [teleport(i, len(ids)) for i in ids]).tolist()))


def test_ranks_from_seeds(spark):
    given = [("A", 1.0, ["B"]), ("B", 1.0, ["A", "C"]), ("D", 1.0, ["A"])]
    seeds = spark.createDataFrame([("A",), ("A",), ("missing",)], "id string")
    got = {r.id: (r.is_seed, r.rank) for r in SeededRanks(spark.createDataFrame(given, LINES), seeds).fixed_point().collect()}
    assert {k: v[1] for k, v in got.items()} == pytest.approx({"A": 5 / 17, "B": 4 / 17, "C": 8 / 85, "D": 0}, rel=1e-6, abs=1e-15)
    assert [k for k, v in got.items() if v[0]] == ["A"]
    none = SeededRanks(spark.createDataFrame(given, LINES), seeds.limit(0)).fixed_point().collect()
    assert len(none) == 4 and all(r.rank == 0 and not r.is_seed for r in none)


def test_ranks_far_from_the_seeds(spark):
    # A long chain behind two cycles of different length, which exchange rank in turns.
    rng = np.random.default_rng(0)
    given = [(f"n{i}", 0.0, [f"n{i + 1}"]) for i in range(60)] + [("n0", 0.0, ["n0", "m1"]), ("m1", 0.0, ["m2"]), ("m2", 0.0, ["m1", "n3"])]
    given += [(f"p{i}", 0.0, [f"p{j}" for j in rng.integers(0, 40, 3)]) for i in range(40)] + [("m1", 0.0, ["p1"])]
    seeds = spark.createDataFrame([("n0",), ("p7",)], "id string")
    wanted = solve(given, lambda i, n: 0.1 if i in ("n0", "p7") else 0.0)
    got = {r.id: r.rank for r in SeededRanks(spark.createDataFrame(given, LINES), seeds, links_per_salt=2).fixed_point().collect()}
    assert got == pytest.approx(wanted, rel=1e-6, abs=1e-15)


def test_one_very_high_rank_does_not_keep_the_update_running(spark):
    given = [(f"n{i}", 1.0, ["hub"]) for i in range(3000)] + [("hub", 1e9, ["a"]), ("a", 1e9, ["hub"])]
    ranks, updates = RankIteration(spark.createDataFrame(given, LINES)).converge()
    assert updates < 200 and ranks.where("id = 'hub'").first().rank == pytest.approx(solve(given, lambda i, n: 0.05)["hub"], rel=1e-6)


def test_settled_nodes_stop_sending(spark):
    it = RankIteration(spark.createDataFrame([("A", 1.0, ["B", "C"]), ("B", 1.0, ["C"])], LINES))
    start = spark.createDataFrame([("A", 1.0, 0.5), ("B", 2.0, 1e-9)], "id string, rank double, rest double")
    after = it._pass_on(it.nodes.select("id", "node", "salts").join(start, "id").drop("id"), 1e-6)
    got = {r.id: (r.rank, r.rest) for r in it.nodes.select("id", "node").join(after, "node").collect()}
    # A hands on all it has, B adds what it gets to what it holds back, C gets nothing from B.
    assert got["A"] == (1.5, 0.0) and got["B"] == pytest.approx((2.0, 0.2 + 1e-9), abs=1e-12) and got["C"] == pytest.approx((0.0, 0.2))


def test_refreshed_ranks(spark):
    rng = np.random.default_rng(1)
    sites = [[(f"s{s}p{i}", 0.0, [f"s{s}p{j}" for j in rng.integers(0, 30, rng.integers(0, 5))]) for i in range(30)] for s in range(10)]
    saved = [line for site in sites for line in site]
    old = solve(saved, lambda i, n: 0.05)
    saved = [(i, old[i], out) for i, _, out in saved]
    at = "2026-03-01 10:00:0"
    changes = [(1, at + "1", "s3p1", ["s3p2", None, "new"]), (2, at + "2", "s3p1", ["s3p5", "s3p5", "s3p1"]), (3, at + "2", "s3p4", ["s3p9"])]
    changes += [(4, at + "2", "s3p4", None), (5, at + "3", "fresh", []), (6, at + "3", "s3p7", ["s3p8", "newer"])]
    given = spark.createDataFrame(changes, "change_id long, changed_at string, page string, links array<string>")
    lines = changed_lines(spark.createDataFrame(saved, LINES), newest_changes(given))
    after = [tuple(r) for r in lines.collect()]
    assert sorted(r[0] for r in after if r[1] is None) == ["fresh", "s3p1", "s3p7"] and not [r for r in after if r[0] == "s3p4"]
    ranks = spark.createDataFrame(list(old.items()), "id string, old_rank double")
    got = RankRefresh(lines, ranks).refreshed().collect()
    assert {r.id: r.rank for r in got} == pytest.approx(solve(after, lambda i, n: 0.05), rel=1e-6)
    # Only one site has changed, so no page of another one is touched.
    assert {r.id[:2] for r in got if r.moved} <= {"s3", "ne", "fr"}
    assert {r.id for r in got if r.old_rank is None} == {"fresh", "newer"}


def test_rank_queries_over_odd_tables(spark, odd, tmp_path):
    assert graph.pagerank_personalized(spark, odd).where("rank < 0 or rank is null").isEmpty()
    output = str(tmp_path / "ranks")
    got = {r.id: r.rank for r in jobs.rank_refresh_job(spark, odd, output).collect()}
    again = jobs.read_graph_lines(spark, output)
    assert {r.id: r.rank for r in again.collect()} == pytest.approx(got, rel=1e-6)
    anew, _ = RankIteration(again).converge()
    assert {r.id: r.rank for r in anew.collect()} == pytest.approx(got, rel=1e-6)
