"""A flat navigable graph over unit vectors: robust-pruned build and range-expanding search.

Plain numpy on one bounded shard at a time.  Points enter the graph in small
batches.  Each batch searches the graph so far from its medoids, and every point
keeps the neighbours that robust pruning leaves: the nearest one, then the
nearest of those that are not much closer to a kept neighbour than to the
point itself.  A search walks greedily towards the query with a beam of
candidates; once it has reached the range it was asked for, it expands
everything within the range until nothing new turns up.
"""

from __future__ import annotations

import numpy as np

DEGREE, BEAM, ALPHA, STARTS = 24, 48, 1.2, 32
# Queries answered at a time.
ASKED = 512
# Part of the points that enters the graph at a time.
BATCH_SHARE = 0.04
# Cosine below the wanted one at which range expansion still passes through.
SLACK = 0.02


def medoids(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """Where searches start: the point nearest to the mean of each part of the shard.

    Parts form around random points, so a dense group, which few edges enter,
    has a start of its own.
    """
    seeds = points[np.random.default_rng(seed).permutation(len(points))[:STARTS]]
    part = (points @ seeds.T).argmax(1)
    order = np.argsort(part, kind="stable")
    filled, first = np.unique(part[order], return_index=True)
    means = np.add.reduceat(points[order], first, 0)
    own = np.einsum("ij,ij->i", points, means[np.searchsorted(filled, part)])
    return np.unique([np.flatnonzero(part == p)[own[part == p].argmax()] for p in filled])


def greedy_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points met on the way to each query, best first, and their cosines; -1 fills up."""
    count = len(queries)
    best = np.full((count, beam), -1)
    cosines = np.full((count, beam), -np.inf, np.float32)
    best[:, : len(starts)], cosines[:, : len(starts)] = starts, queries @ points[starts].T
    expanded = np.zeros((count, beam), bool)
    met = np.zeros((count, len(points)), bool)
    met[:, starts] = True
    live = np.arange(count)
    while len(live):
        open_ = np.where(expanded[live] | (best[live] < 0), -np.inf, cosines[live])
        wave = np.argpartition(-open_, 3, 1)[:, :4]
        useful = np.isfinite(np.take_along_axis(open_, wave, 1))
        going = useful.any(1)
        live, wave, useful = live[going], wave[going], useful[going]
        if not len(live):
            break
        row = live[:, None]
        expanded[row, wave] |= useful
        near = np.where(useful[:, :, None], edges[best[row, wave]], -1).reshape(len(live), -1)
        at, column = np.nonzero(near >= 0)
        node = near[at, column]
        pair = np.unique(live[at] * len(points) + node)
        query, node = np.divmod(pair, len(points))
        fresh = ~met[query, node]
        query, node = query[fresh], node[fresh]
        met[query, node] = True
        found = np.einsum("ij,ij->i", queries[query], points[node])
        # New points of each query side by side with its beam, and the best of both stay.
        sizes = np.bincount(query, minlength=count)
        place = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        width = int(sizes.max(initial=0))
        new, new_cosines = np.full((count, width), -1), np.full((count, width), -np.inf, np.float32)
        new[query, place], new_cosines[query, place] = node, found
        all_cosines = np.concatenate((cosines[live], new_cosines[live]), 1)
        keep = np.argsort(-all_cosines, 1, kind="stable")[:, :beam]
        cosines[live] = np.take_along_axis(all_cosines, keep, 1)
        best[live] = np.take_along_axis(np.concatenate((best[live], new[live]), 1), keep, 1)
        passed = np.concatenate((expanded[live], np.zeros((len(live), width), bool)), 1)
        expanded[live] = np.take_along_axis(passed, keep, 1)
    return best, cosines


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """At most ``degree`` neighbours for each owner out of its candidates; -1 fills up."""
    candidates = np.where(candidates == owners[:, None], -1, candidates)
    cosines = np.where(candidates < 0, -np.inf, np.einsum("ij,ikj->ik", points[owners], points[candidates]))
    order = np.argsort(-cosines, 1)
    candidates, cosines = np.take_along_axis(candidates, order, 1), np.take_along_axis(cosines, order, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    alive, vectors = candidates >= 0, points[candidates]
    spare = alive.copy()
    kept = np.full((len(owners), degree), -1)
    row = np.arange(len(owners))
    for place in range(degree):
        first = alive.argmax(1)
        some = alive[row, first]
        if not some.any():
            break
        kept[some, place] = candidates[row, first][some]
        alive[row, first] = spare[row, first] = False
        # Squared distances of unit vectors are 2 - 2 cos.
        between = np.einsum("ij,ikj->ik", vectors[row, first], vectors)
        alive &= ALPHA**2 * (1 - between) > 1 - cosines
    # Free places go to the nearest of the rest, which ties dense groups together.
    rest = np.where(spare, candidates, -1)
    both = np.concatenate((kept, np.take_along_axis(rest, np.argsort(~spare, 1, kind="stable"), 1)), 1)
    return np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)[:, :degree]


def build(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """Neighbours of every point, as rows of a matrix filled up with -1."""
    count, starts = len(points), medoids(points)
    edges = np.full((count, 2 * DEGREE), -1)
    order = np.random.default_rng(seed).permutation(count)
    order = np.concatenate((starts, order[~np.isin(order, starts)]))
    edges[starts, :DEGREE] = robust_prune(points, starts, np.tile(starts, (len(starts), 1)))
    done = len(starts)
    while done < count:
        batch = order[done : done + max(1, min(done, int(BATCH_SHARE * count) + 1))]
        met, _ = greedy_search(points, edges, points[batch], starts)
        # Points that enter together cannot meet in the graph yet.
        together = points[batch] @ points[batch].T
        nearest = np.argsort(-together, 1)[:, : DEGREE + 1]
        kept = robust_prune(points, batch, np.concatenate((met, batch[nearest]), 1))
        edges[batch, :DEGREE] = kept
        _link_back(points, edges, batch, kept)
        done += len(batch)
    _reach_all(points, edges, starts)
    return edges


def _reach_all(points: np.ndarray, edges: np.ndarray, starts: np.ndarray) -> None:
    """Give every point that its own search misses an edge from where that search ended."""
    met = np.concatenate([greedy_search(points, edges, points[i : i + ASKED], starts)[0] for i in range(0, len(points), ASKED)])
    for lost in np.flatnonzero((met != np.arange(len(points))[:, None]).all(1)):
        ends = met[lost][met[lost] >= 0]
        free = (edges[ends] < 0).any(1)
        end = ends[free.argmax()]
        edges[end, edges[end].argmin() if free.any() else -1] = lost


def _link_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray, kept: np.ndarray) -> None:
    """Add the opposite edges; a point with too many is pruned again."""
    at, column = np.nonzero(kept >= 0)
    source, target = batch[at], kept[at, column]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, sizes = np.unique(target, return_index=True, return_counts=True)
    incoming = np.full((len(nodes), int(sizes.max(initial=0))), -1)
    incoming[np.repeat(np.arange(len(nodes)), sizes), np.arange(len(target)) - np.repeat(first, sizes)] = source
    both = np.concatenate((edges[nodes], incoming), 1)
    full = (both >= 0).sum(1) > edges.shape[1]
    packed = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)[:, : edges.shape[1]]
    edges[nodes[~full]] = packed[~full]
    if full.any():
        edges[nodes[full]] = -1
        edges[nodes[full], :DEGREE] = robust_prune(points, nodes[full], both[full])


def range_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, cosine: float, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) of about at least ``cosine``, to be verified by the caller."""
    starts, found = medoids(points), []
    for i in range(0, len(queries), ASKED):
        query, point = _range_of(points, edges, queries[i : i + ASKED], cosine, beam, starts)
        found.append((query + i, point))
    return tuple(np.concatenate(part) for part in zip(*found))


def full_search(points: np.ndarray, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`range_search`, by comparing every query with every point."""
    found = []
    for i in range(0, len(queries), ASKED):
        # Single precision may fall a little short of the wanted cosine.
        query, point = np.nonzero(queries[i : i + ASKED] @ points.T >= cosine - 1e-4)
        found.append((query + i, point))
    return tuple(np.concatenate(part) for part in zip(*found))


def _range_of(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, cosine: float, beam: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    best, cosines = greedy_search(points, edges, queries, starts, beam)
    query, place = np.nonzero(cosines >= cosine - SLACK)
    node = best[query, place]
    met = np.zeros((len(queries), len(points)), bool)
    met[query, node] = True
    while len(query):
        near = edges[node]
        at, column = np.nonzero(near >= 0)
        pair = query[at] * len(points) + near[at, column]
        pair = np.unique(pair[~met.ravel()[pair]])
        query, node = np.divmod(pair, len(points))
        close = np.zeros(len(pair), bool)
        for i in range(0, len(pair), 1 << 18):
            part = slice(i, i + (1 << 18))
            close[part] = np.einsum("ij,ij->i", queries[query[part]], points[node[part]]) >= cosine - SLACK
        query, node = query[close], node[close]
        met[query, node] = True
    return np.nonzero(met)
