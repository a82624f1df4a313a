"""Strong components, hubs and authorities, and triangles, against plain searches."""

import random
from itertools import combinations

import numpy as np
import pytest

from lexigraph.operators import hubs, reach, triangles
from lexigraph.plans import graph

LINES = "id string, links array<string>"


def search(links, start):
    seen, todo = {start}, [start]
    while todo:
        for b in links.get(todo.pop(), ()):
            if b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def plain_regions(given):
    links = {}
    for a, out in given:
        links.setdefault(a, set()).update(out)
    ids = set(links) | {b for out in links.values() for b in out}
    after = {i: search(links, i) for i in ids}
    own = {i: {j for j in after[i] if i in after[j]} for i in ids}
    core = min(own.values(), key=lambda c: (-len(c), min(c)))
    some = min(core)
    region = {i: "core" if i in core else "in" if some in after[i] else "out" if i in after[some] else "other" for i in ids}
    return {i: (min(own[i]), len(own[i]), region[i]) for i in ids}


def cases():
    rng = random.Random(4)
    yield [("A", ["B"]), ("B", ["C"]), ("C", ["A", "D"]), ("E", ["A", "F"])]
    chain = [(f"c{i:02}", [f"c{i + 1:02}"]) for i in range(40)]
    rings = [(f"{r}{i}", [f"{r}{(i + 1) % 7}", "c20"]) for r in "xyz" for i in range(7)] + [("x1", ["y1"]), ("c40", ["z1"])]
    giant = [(f"g{i}", [f"g{rng.randrange(80)}" for _ in range(2)]) for i in range(80)]
    yield chain + rings + giant + [("c05", ["g1"]), ("g2", ["h"]), ("alone", []), ("self", ["self", "self"])]
    yield [("b", []), ("a", [])]


@pytest.mark.parametrize("given", list(cases()))
def test_strong_components(spark, given):
    got = {r.id: tuple(r)[1:] for r in reach.strongly_connected(spark.createDataFrame(given, LINES)).collect()}
    assert got == plain_regions(given)


def test_hubs_and_authorities(spark):
    rng = random.Random(5)
    given = [("A", ["B", "C"]), ("B", ["C"])]
    once = {r.id: (r.hub, r.authority) for r in hubs.hubs_and_authorities(spark.createDataFrame(given, LINES), 1).collect()}
    assert once == {k: pytest.approx(v) for k, v in {"A": (3 / 13**0.5, 0), "B": (2 / 13**0.5, 1 / 5**0.5), "C": (0, 2 / 5**0.5)}.items()}
    given = [(f"n{i}", [f"n{rng.randrange(40)}" for _ in range(rng.randrange(6))]) for i in range(50)] + [("n3", ["n3", "n3", "n9"])]
    ids = sorted({i for i, _ in given} | {b for _, out in given for b in out})
    matrix = np.zeros((len(ids), len(ids)))
    for a, out in given:
        for b in out:
            matrix[ids.index(a), ids.index(b)] += 1
    hub = np.ones(len(ids))
    for _ in range(20):
        authority = matrix.T @ hub
        authority /= np.linalg.norm(authority)
        hub = matrix @ authority
        hub /= np.linalg.norm(hub)
    got = {r.id: (r.hub, r.authority) for r in hubs.hubs_and_authorities(spark.createDataFrame(given, LINES)).collect()}
    assert got == {i: pytest.approx(x, rel=1e-6, abs=1e-15) for i, x in zip(ids, zip(hub, authority))}
    none = hubs.hubs_and_authorities(spark.createDataFrame([("a", [])], LINES)).collect()
    assert [tuple(r) for r in none] == [("a", 0.0, 0.0)]


def test_triangles(spark):
    rng = random.Random(6)
    given = [("A", ["B"]), ("B", ["A", "C"]), ("C", ["A", "D"]), ("D", ["D"])]
    given += [(f"n{i}", [f"n{rng.randrange(30)}" for _ in range(4)]) for i in range(30)] + [("hub", [f"n{i}" for i in range(30)] + [f"leaf{i}" for i in range(300)])]
    near = {}
    for a, out in given:
        for b in [*out, a]:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    near = {a: found - {a} for a, found in near.items()}
    counts = {a: sum(c in near[b] for b, c in combinations(found, 2)) for a, found in near.items()}
    lines = spark.createDataFrame(given, LINES)
    got = {r.id: tuple(r)[1:] for r in triangles.page_triangles(lines).collect()}
    pairs = {a: len(found) * (len(found) - 1) / 2 for a, found in near.items()}
    assert got == {a: (len(near[a]), n, pytest.approx(n / pairs[a]) if pairs[a] else None) for a, n in counts.items()}
    assert got["C"] == (3, 1, pytest.approx(1 / 3)) and got["D"] == (1, 0, None)
    # The hub has 330 neighbours, but starts no pair of them.
    degrees = spark.createDataFrame([(a, len(found)) for a, found in near.items()], "id string, neighbours long")
    made = triangles.open_pairs(triangles.directed_pairs(triangles.neighbour_pairs(lines), degrees))
    assert made.where("a = 'hub'").count() == 0 and made.count() < 1000


def test_link_queries_over_odd_tables(spark, odd):
    nodes = graph.graph_nodes(spark, odd).count()
    assert graph.hubs_and_authorities(spark, odd).count() == nodes
    found = graph.strongly_connected_pages(spark, odd)
    assert found.count() == nodes and found.where("region = 'core'").select("component").distinct().count() == 1
    assert graph.page_triangles(spark, odd).agg({"triangles": "sum"}).first()[0] % 3 == 0
