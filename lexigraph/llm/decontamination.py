"""Finds benchmark items inside documents with a prefix-filtered set join.

An item gives one window for every ``WINDOW`` consecutive words; an item with
fewer words is one window.  A window is a set of word shingles.  Shingles are
ordered by how often the documents hold them, and as a document must hold all
shingles of a window that occurs in it, the rarest one is the only prefix token
that has to be joined.  Each match knows where in its window the token stands,
so it is kept only if enough words lie before and after it, and then the words
themselves are compared.

Documents are read twice, in place: once to count shingles, once to look for
prefix tokens.  A bit table of fixed size tells which words can start a token,
so only those places are joined, with the few words around them.  In benchmarks
of more than some ten million windows the table lets more places through;
results stay the same.

Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count
as a-z.

Defined cases: a null or empty text has no words and no hits; an item without
words has no window; items with equal ids count as one, and an item without an id
marks words but is not listed; documents with equal ids are told apart; empty
tables give no rows or no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.session import stage_table

WINDOW = 10
SHINGLE = 3
FILTER_BITS = 26
# Bytes of words hashed, and characters of text read, at a time.
BLOCK = 1 << 20

_BYTES = np.arange(256)
_IN_WORD = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20 >= 0x61) & (_BYTES | 0x20 <= 0x7A)) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _FACTOR
    return h ^ (h >> np.uint64(29))


class Words:
    """The words of some texts, in one row of arrays."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.fill_null(texts, "")
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        bounds = bounds - bounds[0]
        self.text, inside = _LOWER[raw], _IN_WORD[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[bounds] = True
        self.begins = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        self.ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        # The first word of each text, and the text of each word.
        self.firsts = np.searchsorted(self.begins, bounds)
        self.counts = np.diff(self.firsts)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        lengths = self.ends - self.begins
        so_far, found, i = np.cumsum(lengths), [], 0
        while i < len(lengths):
            before = so_far[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(so_far, before + BLOCK)))
            some = lengths[i:j]
            starts = np.cumsum(some) - some
            within = np.arange(starts[-1] + some[-1]) - np.repeat(starts, some)
            powers = np.full(int(some.max()), _FACTOR).cumprod(dtype=np.uint64)
            letters = self.text[within + np.repeat(self.begins[i:j], some)].astype(np.uint64) + np.uint64(1)
            found.append(_mixed(np.add.reduceat(letters * powers[within], starts)))
            i = j
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words of one text."""
        count = max(0, len(self.hashes) - size + 1)
        total = np.full(count, np.uint64(size))
        for i in range(size):
            total = _mixed(total * _FACTOR + self.hashes[i : i + count])
        at = np.flatnonzero(self.owner[:count] == self.owner[size - 1 :])
        return at, total[at].view(np.int64)

    def between(self, a: int, b: int) -> str:
        """Words a to b - 1, joined by spaces."""
        spans = zip(self.begins[a:b].tolist(), self.ends[a:b].tolist())
        return b" ".join([self.text[x:y].tobytes() for x, y in spans]).decode("utf-8")


def _groups(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows, with about ``BLOCK`` characters of text at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK, append=-1)) + 1
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            yield batch.slice(a, b - a)


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """item, words, size, shingles: every window of every item, with the hashes of its shingles in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches, 1):
            words = Words(batch.column(1))
            by_size = {size: dict(zip(*map(np.ndarray.tolist, words.shingles(size)))) for size in range(1, SHINGLE + 1)}
            rows = []
            for item, first, count in zip(batch.column(0).to_pylist(), words.firsts.tolist(), words.counts.tolist()):
                size = min(window, count)
                part = min(SHINGLE, size)
                for a in range(first, first + count - size + 1) if count else ():
                    rows.append((item, words.between(a, a + size), size, [by_size[part][i] for i in range(a, a + size - part + 1)]))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["item", "words", "size", "shingles"])

    types = [pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64())]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(cut, "item string, words string, size int, shingles array<long>")


def _bit_table(tokens: DataFrame) -> np.ndarray:
    """A bit for the low digits of each token: at most 2 ** FILTER_BITS bits, however many tokens there are."""
    place = F.pmod("token", F.lit(1 << FILTER_BITS))
    cells = tokens.groupBy(F.shiftright(place, 5).cast("int").alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(token, 32L) as int))")).alias("bits")
    ).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table


def _listed(tokens: np.ndarray, table: np.ndarray) -> np.ndarray:
    place = tokens & ((1 << FILTER_BITS) - 1)
    return (table[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1


def shingle_counts(docs: DataFrame, tokens: DataFrame, sizes: list[int], text_col: str = "text") -> DataFrame:
    """token, n: how often the documents hold each listed shingle."""
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches, 0):
            words = Words(batch.column(0))
            found = np.concatenate([words.shingles(size)[1] for size in sizes])
            some, n = np.unique(found[_listed(found, table.value)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n.astype(np.int64))], ["token", "n"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def prefix_places(docs: DataFrame, tokens: DataFrame, sizes: list[int], id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """id, n_words and the places where a prefix token may start, with the words around them."""
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(tokens))
    place = pa.struct([("token", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches, 1):
            words = Words(batch.column(1))
            at, found, size = [], [], []
            for n in sizes:
                first, hashes = words.shingles(n)
                hit = _listed(hashes, table.value)
                at, found, size = [*at, first[hit]], [*found, hashes[hit]], [*size, np.full(hit.sum(), n)]
            at, found, size = map(np.concatenate, (at, found, size))
            order = np.argsort(at, kind="stable")
            at, found, size = at[order], found[order], size[order]
            owner = words.owner[at]
            begin = np.maximum(words.firsts[owner], at - window + size)
            end = np.minimum(words.firsts[owner + 1], at + window)
            around = pa.array([words.between(a, b) for a, b in zip(begin.tolist(), end.tolist())], pa.string())
            columns = [pa.array(found), pa.array((at - words.firsts[owner]).astype(np.int32)), pa.array((at - begin).astype(np.int32)), around]
            bounds = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            places = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(columns, fields=list(place)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.counts.astype(np.int64)), places], ["id", "n_words", "places"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {id_type}, n_words long, places array<struct<token:long,at:int,before:int,around:string>>")


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside a window), items (ids found, as sorted strings), contaminated."""
    windows = stage_table(benchmark_windows(benchmark, item_col, item_text_col, window), "benchmark-windows")
    sizes = [r[0] for r in windows.select(F.least("size", F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    distinct = windows.dropDuplicates(["words"]).select("words", "size", F.posexplode("shingles").alias("offset", "token"))
    counts = stage_table(shingle_counts(docs, distinct.select("token"), sizes, text_col), "shingle-counts")
    # Windows with a shingle that no document holds cannot occur.
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "token"))
    prefixes = distinct.join(counts, "token", "left").groupBy("words", "size").agg(rarest.alias("prefix")).where("prefix.n > 0")
    index = stage_table(prefixes.select("words", "size", "prefix.token", "prefix.offset"), "prefix-tokens")
    found = prefix_places(docs, index.select("token"), sizes, id_col, text_col, window)
    read = stage_table(found.withColumn("row", F.monotonically_increasing_id()), "read-documents")
    hits = stage_table(_verified(read.select("row", F.explode("places").alias("place")).select("row", "place.*"), index), "benchmark-hits")
    marked = _covered(hits)
    pairs = hits.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words")
    listed = pairs.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    results = stage_table(marked.join(listed, "row"), "contaminated-documents")
    return read.select("row", "id", "n_words").join(results, "row", "left").select(
        "id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _verified(places: DataFrame, index: DataFrame) -> DataFrame:
    """row, words, start, size: the windows that really stand at the places of their prefix tokens."""
    around = F.split("around", " ")
    fits = (F.col("before") >= F.col("offset")) & (F.col("before") - F.col("offset") + F.col("size") <= F.size(around))
    same = F.array_join(F.slice(around, F.col("before") - F.col("offset") + 1, F.col("size")), " ") == F.col("words")
    joined = places.join(index, "token").where(F.when(fits, same).otherwise(False))
    return joined.select("row", "words", (F.col("at") - F.col("offset")).alias("start"), "size")


def _covered(hits: DataFrame) -> DataFrame:
    """row, n_hit: the number of different words inside the hits, which are marked as bits in cells of 32 words."""
    spans = hits.select("row", "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    cells = spans.select("*", F.explode(F.expr("sequence(start div 32, (end - 1) div 32)")).alias("cell"))
    bits = F.expr("shiftleft(1L, cast(least(end - cell * 32, 32) as int)) - shiftleft(1L, cast(greatest(start - cell * 32, 0) as int))")
    marked = cells.groupBy("row", "cell").agg(F.bit_or(bits).alias("bits"))
    return marked.groupBy("row").agg(F.sum(F.bit_count("bits")).cast("long").alias("n_hit"))
