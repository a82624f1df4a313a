"""Link communities, against planted groups and moves made one node at a time."""

from collections import Counter, defaultdict

import numpy as np
from lexigraph.plans import graph

LINES = "id string, rank double, links array<string>"


def pairs_of(lines):
    return Counter(tuple(sorted((id_, t))) for id_, out in lines for t in out if t != id_)


def modularity(pairs, group):
    m, inside, ends = sum(pairs.values()), Counter(), Counter()
    for (a, b), w in pairs.items():
        inside[group[a]] += w * (group[a] == group[b])
        ends[group[a]] += w
        ends[group[b]] += w
    return sum(inside[c] / m - (ends[c] / (2 * m)) ** 2 for c in ends)


def one_by_one(pairs):
    """Communities found by moving single nodes until none gains, then merging and starting again."""
    ends = 2 * sum(pairs.values())
    near, degree = defaultdict(Counter), Counter()
    for (a, b), w in pairs.items():
        near[a][b] += w
        near[b][a] += w
        degree[a] += w
        degree[b] += w
    top = {a: a for a in near}
    while True:
        at, total, moved = {a: a for a in near}, Counter(degree), True
        while moved:
            moved = False
            for a in sorted(near):
                towards = Counter({at[a]: 0})
                for b, w in near[a].items():
                    if b != a:
                        towards[at[b]] += w
                total[at[a]] -= degree[a]
                gain = {c: w - degree[a] * total[c] / ends for c, w in towards.items()}
                best = max(sorted(gain), key=gain.get)
                if gain[best] > gain[at[a]] + 1e-9:
                    at[a], moved = best, True
                total[at[a]] += degree[a]
        if all(a == c for a, c in at.items()):
            return top
        top = {a: at[c] for a, c in top.items()}
        merged, sums = defaultdict(Counter), Counter()
        for a, others in near.items():
            sums[at[a]] += degree[a]
            for b, w in others.items():
                merged[at[a]][at[b]] += w
        near, degree = merged, sums


def test_modularity_near_that_of_single_moves(spark, odd):
    lines = [(r.id, r.links) for r in graph.saved_lines(spark, odd).collect()]
    pairs = pairs_of(lines)
    rows = graph.link_communities(spark, odd).collect()
    group = {r.id: r.community for r in rows}
    assert len(group) == len(rows) == len({*(i for i, _ in lines), *(t for _, out in lines for t in out)})
    reached = modularity(pairs, group)
    assert reached >= 0.95 * modularity(pairs, one_by_one(pairs)), reached
