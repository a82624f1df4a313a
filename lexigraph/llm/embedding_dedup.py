"""Near-duplicate vectors by cosine similarity, found with a flat navigable graph.

Vectors are compared within their label.  Equal vectors are collapsed first.
A label with more vectors than fit one shard is cut into cells around centroids;
a vector belongs to its nearest cell and to every cell whose border is within
reach of a near-duplicate, so shards overlap.  Each shard builds a robust-pruned
graph, the neighbour lists that a vector got in different shards are united, and
every vector searches the united graph of its own cell from the medoids,
expanding everything within the wanted range.  Cosines are verified in double
precision.  Samples of the vectors with and without a link found in either
direction are compared with all others to audit recall; while
it is too low, the search is repeated with wider cell borders and a wider beam.
The last repetition misses nothing: its borders hold every possible
near-duplicate, and each shard is compared in full.

A cell that stays larger than a shard, such as one dense group, is cut into
blocks, and its vectors search every block, so memory is bounded and no pair is
given up.  Links are counted where they are found; only a spanning star of each
local group is passed on to find the connected groups.

Defined cases: vectors that are null, empty, zero or hold a null or non-finite
component link with nothing, nor do vectors without a label or of different
lengths; of a group the smallest id stands for all, null ids last; of rows with
equal ids one is kept; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.rows import hashed_sample
from lexigraph.llm.vector_graph import BEAM, build, full_search, range_search
from lexigraph.operators.components import connected_components
from lexigraph.session import stage_table

SHARD = 8000
# Vectors from which centroids are fitted, and the most centroids.
CENTROID_SAMPLE, CENTROIDS = 50_000, 1024
# Vectors with a link, and as many without, whose links are audited.
AUDITED = 256
RECALL = 0.95
# Border width in standard deviations of evenly spread differences, and beam, of
# each search; without a beam, all vectors of a shard are compared.
SEARCHES = ((4, BEAM), (8, 2 * BEAM), (16, 4 * BEAM), (math.inf, None))


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shard: int = SHARD,
) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept."""
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    rows = stage_table(named.withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = F.coalesce(_usable(F.col("vector")) & F.col("label").isNotNull(), F.lit(False))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first")
    distinct = stage_table(
        rows.where(usable).groupBy("label", "vector").agg(first, F.count(F.lit(1)).alias("copies")).withColumn("node", F.col("first.row")),
        "distinct-vectors",
    )
    for border, beam in SEARCHES:
        cells = stage_table(_cells(distinct, cosine, shard, border), "vector-cells")
        no_list = F.array().cast("array<long>").alias("neighbours")
        neighbours = stage_table(_graph(cells), "vector-graph") if beam else distinct.select("node", no_list)
        found = stage_table(_search(cells, neighbours, cosine, beam), "vector-links")
        # A vector that another one found has a link, even if its own search missed it.
        linked = F.max(F.col("links").isNull() | (F.col("links") > 0)).alias("linked")
        links = stage_table(found.groupBy("node").agg(F.coalesce(F.sum("links"), F.lit(0)).alias("links"), linked), "link-counts")
        if not beam or audit_recall(distinct, links, cosine) >= RECALL:
            break
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = distinct.select("label", "vector", "node", "first", "copies").join(roots, "node")
    tops = grouped.groupBy("root").agg(F.min("first").alias("top"))
    classes = grouped.join(tops, "root").join(links, "node").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), (F.col("links") + F.col("copies") - 1).alias("links"), "top"
    )
    # Only vectors with a partner need their group looked up.
    classes = stage_table(classes.where("links > 0"), "vector-groups")
    return rows.join(classes, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")) & usable, "left").select(
        "id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("top").isNull(), F.col("id")).otherwise(F.col("top.id")).alias("component_id"),
        (F.col("top").isNull() | (F.col("row") == F.col("top.row"))).alias("kept"),
    )


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def _unit(vectors: pa.Array) -> np.ndarray:
    """Unit vectors from a column of equally long lists."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = flat.reshape(len(vectors), -1)
    # Scaled first, so that squares of very large or small components stay finite.
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _column(table: pa.Table, name: str) -> pa.Array:
    return table.column(name).combine_chunks()


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = (sample @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-30), centroids)
    return centroids


def _cells(distinct: DataFrame, cosine: float, shard: int, border: float) -> DataFrame:
    """node, copies, vector with each cell (label, length, cell) it belongs to, whether it is at home there, and the cell's blocks."""
    sized = distinct.select("node", "copies", "vector", "label", F.size("vector").alias("length"))
    groups = sized.groupBy("label", "length").agg(F.count(F.lit(1)).alias("vectors"))
    large = groups.where(F.col("vectors") > shard)
    lengths = {r.length: r.most for r in large.groupBy("length").agg(F.max("vectors").alias("most")).collect()}
    books = {}
    for length, most in lengths.items():
        same = sized.where(F.col("length") == length)
        rate = min(1.0, CENTROID_SAMPLE / same.count())
        sample = same.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < rate * (1 << 20)).select("vector").toArrow()
        count = min(CENTROIDS, math.ceil(2 * most / shard))
        books[length] = fit_centroids(_unit(_column(sample, "vector")), count)
    reach = math.sqrt(2 - 2 * cosine)

    def assign(vectors: pa.Array, length: int) -> list[list[int]]:
        centroids = books[length]
        near = _unit(vectors) @ centroids.T
        home = near.argmax(1)
        apart = np.linalg.norm(centroids[home][:, None] - centroids[None], axis=2)
        # How far a near-duplicate can be shifted towards another centroid: never more
        # than its whole distance, and less if differences spread over many dimensions.
        shift = reach * min(1.0, border / math.sqrt(length)) * apart + 1e-9
        inside = near >= near[np.arange(len(near)), home][:, None] - shift
        return [[h, *(c for c in np.flatnonzero(row).tolist() if c != h)] for h, row in zip(home.tolist(), inside)]

    @F.arrow_udf("array<int>")
    def cells_of(vectors: pa.Array, lengths: pa.Array) -> pa.Array:
        kinds, out = lengths.to_numpy(zero_copy_only=False), [[0]] * len(vectors)
        # Spark may ask for vectors that the join then leaves out.
        for length in set(kinds.tolist()) & books.keys():
            at = np.flatnonzero(kinds == length)
            for i in range(0, len(at), 1024):
                part = at[i : i + 1024]
                for place, found in zip(part.tolist(), assign(vectors.take(pa.array(part)), length)):
                    out[place] = found
        return pa.array(out, pa.list_(pa.int32()))

    key = ["label", "length"]
    placed = sized.join(large.select(*key), key, "left_anti").withColumn("cells", F.array(F.lit(0)))
    if books:
        many = sized.join(large.select(*key), key, "left_semi")
        placed = placed.unionByName(many.withColumn("cells", cells_of("vector", "length")))
    placed = placed.select("*", F.posexplode("cells").alias("rank", "cell")).drop("cells").withColumn("home", F.col("rank") == 0).drop("rank")
    blocks = placed.groupBy(*key, "cell").agg(F.ceil(F.count(F.lit(1)) / shard).cast("int").alias("blocks"))
    return placed.join(blocks, [*key, "cell"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def _graph(cells: DataFrame) -> DataFrame:
    """node, neighbours: the united neighbour lists from all shards."""

    def edges_of(table: pa.Table) -> pa.Table:
        edges = build(_unit(_column(table, "vector")).astype(np.float32))
        nodes = _column(table, "node").to_numpy()
        some = edges >= 0
        ends = np.concatenate(([0], np.cumsum(some.sum(1)))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(nodes[edges[some]]))
        return pa.table({"node": pa.array(nodes), "neighbours": lists})

    shards = cells.select("label", "length", "cell", "block", "node", "vector").groupBy("label", "length", "cell", "block")
    built = shards.applyInArrow(edges_of, "node long, neighbours array<long>")
    return built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))


def _search(cells: DataFrame, neighbours: DataFrame, cosine: float, beam: int | None) -> DataFrame:
    """For every vector its verified links in one block, and the smallest node of its local group.

    A node that was only found, not searched for, has null links.
    """
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    key = ["label", "length", "cell"]
    no_list = F.lit(None).cast("array<long>")
    searched = cells.join(neighbours, "node").select(*key, "block", every.alias("side"), "node", "copies", "vector", "neighbours")
    asking = cells.where("home").select(*key, every.alias("block"), F.col("block").alias("side"), "node", "copies", "vector", no_list.alias("neighbours"))

    def links_of(table: pa.Table) -> pa.Table:
        asks = _column(table, "neighbours").is_null().to_numpy(zero_copy_only=False)
        nodes, copies = _column(table, "node").to_numpy(), _column(table, "copies").to_numpy()
        exact = _unit(_column(table, "vector"))
        points, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        if not len(points) or not len(queries):
            return pa.table({"node": nodes[:0], "links": copies[:0], "root": nodes[:0]})
        points = points[np.argsort(nodes[points])]
        near, sought = exact[points].astype(np.float32), exact[queries].astype(np.float32)
        if beam:
            query, point = range_search(near, _local_edges(table, nodes, points), sought, cosine, beam)
        else:
            query, point = full_search(near, sought, cosine)
        cosines = np.concatenate(
            [np.einsum("ij,ij->i", exact[queries[query[i : i + 65536]]], exact[points[point[i : i + 65536]]]) for i in range(0, len(query), 65536)]
            or [np.zeros(0)]
        )
        kept = (cosines >= cosine) & (nodes[queries[query]] != nodes[points[point]])
        query, point = query[kept], points[point[kept]]
        counts = np.bincount(query, copies[point], len(queries)).astype(np.int64)
        asked, met = nodes[queries], nodes[point]
        root = _roots(asked[query], met)
        found = np.setdiff1d(met, asked)
        links = pa.array(np.concatenate((counts, np.zeros(len(found), np.int64))), mask=np.arange(len(asked) + len(found)) >= len(asked))
        all_nodes = np.concatenate((asked, found))
        return pa.table({"node": all_nodes, "links": links, "root": np.array([root.get(n, n) for n in all_nodes.tolist()], np.int64)})

    return searched.unionByName(asking).groupBy(*key, "block", "side").applyInArrow(links_of, "node long, links long, root long")


def _local_edges(table: pa.Table, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The united lists of a shard's points, without neighbours that lie elsewhere, as places among ``points``."""
    lists = _column(table, "neighbours").take(pa.array(points))
    sizes = lists.value_lengths().to_numpy()
    own, flat = nodes[points], lists.flatten().to_numpy()
    at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
    edges = np.full((len(points), max(1, int(sizes.max()))), -1)
    ends = np.cumsum(sizes)
    edges[np.repeat(np.arange(len(points)), sizes), np.arange(len(flat)) - np.repeat(ends - sizes, sizes)] = np.where(own[at] == flat, at, -1)
    return edges


def _roots(a: np.ndarray, b: np.ndarray) -> dict[int, int]:
    """The smallest node that each node of the pairs can reach."""
    nodes, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return dict(zip(nodes.tolist(), nodes[root].tolist()))


def audit_recall(distinct: DataFrame, links: DataFrame, cosine: float, audited: int = AUDITED) -> float:
    """The part of its links that a vector with any has found on average, measured against all vectors.

    ``links`` has node, links and linked: whether a link of the vector is known
    from either side.  Both kinds are sampled, so the audit sees vectors with
    links however rare they are; each counts for as many as it stands for.
    """
    found, weights = {}, {}
    for kind in (links.where("linked"), links.where("not linked")):
        chosen = hashed_sample(kind, "node", audited).collect()
        found |= {r.node: r.links for r in chosen}
        weights |= dict.fromkeys((r.node for r in chosen), kind.count() / max(1, len(chosen)))
    if not found:
        return 1.0
    sample = distinct.where(F.col("node").isin(list(found))).select("node", "label", "vector").toArrow()
    nodes, labels = sample.column("node").to_pylist(), sample.column("label").to_pylist()
    vectors = sample.column("vector").to_pylist()

    def compare(batches):
        for batch in batches:
            ids, kinds = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist())
            lengths = batch.column(2).value_lengths().to_numpy()
            for node, label, vector in zip(nodes, labels, vectors):
                at = np.flatnonzero((kinds == label) & (lengths == len(vector)) & (ids != node))
                if len(at):
                    cosines = _unit(batch.column(2).take(pa.array(at))) @ _unit(pa.array([vector]))[0]
                    actual = int(batch.column(3).to_numpy()[at][cosines >= cosine].sum())
                    yield pa.RecordBatch.from_pydict({"node": [node], "actual": [actual]})

    compared = distinct.select("node", "label", "vector", "copies").mapInArrow(compare, "node long, actual long")
    actual = {r.node: r.actual for r in compared.groupBy("node").agg(F.sum("actual").alias("actual")).where("actual > 0").collect()}
    total = sum(weights[n] for n in actual)
    return sum(weights[n] * min(found[n], a) / a for n, a in actual.items()) / total if actual else 1.0
