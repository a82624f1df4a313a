"""Byte-level BPE encoding and decoding with a public rank file.

Texts are cut into pieces without a regular expression.  Every code point has
a class (letter, number, space, other white space, anything else), looked up
for a whole batch at once.  A small automaton says where a piece starts; the
effect of one character is a function from state to state, such functions
compose associatively, and all compositions that can occur are numbered in
advance.  Finding every boundary is then a prefix scan of table look-ups over
the batch.  The pieces go through a cache of pair merging, and the byte offset
of every token is kept, which is what decoding needs to place its bytes.

The pieces are those of the split pattern that belongs to the rank files:
contractions ('s 't 're 've 'm 'll 'd), runs of letters, numbers or other
characters with at most one space before them, and runs of white space that
leave their last character to what follows.

Defined cases: a null text counts as empty and has no tokens; null ids decode
to no bytes; texts of any length are scanned in blocks.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENS = StructType([StructField(name, ArrayType(IntegerType())) for name in ("ids", "offsets")])

# Symbols the automaton reads.  A white space character is the last of its run
# when something else follows it; an apostrophe may open a contraction.
LETTER, NUMBER, OTHER, LAST_SPACE, LAST_WHITE, INNER_WHITE, SHORT, LONG, END = range(9)
# States after a character: nothing open, a single space that the next run may
# take, inside a run, and inside a contraction with so many letters to come.
FRESH, SPACE, LETTERS, NUMBERS, OTHERS, WHITES, TWO_LEFT, ONE_LEFT = range(8)

WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters and numbers that Unicode 16 added, which older versions of Python's
# character data lack: first and last code point of each range.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
]
# Characters scanned at a time, pieces remembered, and length from which
# merging uses a heap.
BLOCK = 1 << 19
CACHED = 100_000
LONG_PIECE = 64


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at the character."""
    if symbol == END:
        return FRESH, False
    if symbol == LETTER and state in (TWO_LEFT, ONE_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else FRESH), False
    run = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, INNER_WHITE: WHITES}
    if symbol in run:
        return run[symbol], state != run[symbol] and not (state == SPACE and symbol != INNER_WHITE)
    if symbol in (SHORT, LONG):
        if state in (SPACE, OTHERS):
            return OTHERS, False
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    return (SPACE if symbol == LAST_SPACE else FRESH), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number by symbol, composition table, functions, piece starts by (state, symbol)."""
    single = [tuple(_step(q, s)[0] for q in range(8)) for s in range(9)]
    functions = list(dict.fromkeys(single))
    for f in functions:  # grows while new compositions turn up
        functions += [h for g in single if (h := tuple(g[q] for q in f)) not in functions]
    number = {f: i for i, f in enumerate(functions)}
    compose = np.array([[number[tuple(g[q] for q in f)] for g in functions] for f in functions], np.int32)
    starts = np.array([[_step(q, s)[1] for s in range(9)] for q in range(8)])
    return np.array([number[f] for f in single], np.int32), compose, np.array(functions, np.uint8), starts


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER, LAST_SPACE or LAST_WHITE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1
    )
    for kind, ranges in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[WHITE] = LAST_WHITE
    table[0x20] = LAST_SPACE
    return table


def _scan(f: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """f[0] then f[1] ... then f[i], for every i, as numbers of functions."""
    if len(f) < 64:
        out = f.copy()
        for i in range(1, len(f)):
            out[i] = compose[out[i - 1], f[i]]
        return out
    columns = 64
    rows = -(-len(f) // columns)
    padded = np.full(rows * columns, f[-1])
    padded[: len(f)] = f
    table = np.ascontiguousarray(padded.reshape(rows, columns).T)
    for j in range(1, columns):
        table[j] = compose[table[j - 1], table[j]]
    before = _scan(table[-1], compose)
    table[:, 1:] = compose[before[None, :-1], table[:, 1:]]
    return np.ascontiguousarray(table.T).reshape(-1)[: len(f)]


def piece_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Positions where pieces start in texts that are joined by one character each.

    ``ends`` holds the positions of those joining characters, the one after
    the last text included.
    """
    symbol_function, compose, functions, starts = _automaton()
    classes, found, state = _classes(), [], FRESH
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[at : at + BLOCK + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.append(codes, np.zeros(2, np.uint32))
        symbols = classes[codes]
        here = ends[np.searchsorted(ends, at) : np.searchsorted(ends, at + len(codes))] - at
        codes[here] = 0
        symbols[here] = END
        n = min(BLOCK, len(text) - at)
        now, following = symbols[:n], symbols[1 : n + 1]
        white = (now == LAST_SPACE) | (now == LAST_WHITE)
        now = np.where(white & np.isin(following, (LAST_SPACE, LAST_WHITE, END)), INNER_WHITE, now)
        quotes = np.flatnonzero(codes[:n] == ord("'"))
        a, b = codes[quotes + 1], codes[quotes + 2]
        now[quotes[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(x), ord(y)) for x, y in ("re", "ve", "ll")]
        now[quotes[np.logical_or.reduce([(a == x) & (b == y) for x, y in pairs])]] = LONG
        after = functions[_scan(symbol_function[now], compose), state]
        before = np.concatenate((np.array([state], np.uint8), after[:-1]))
        found.append(np.flatnonzero(starts[before, now]) + at)
        state = int(after[-1])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class Merges:
    """Pair merging: the adjacent pair of lowest rank first, the leftmost of equals, until none is left."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.none = len(ranks) + 256
        pairs = {
            ranks[t[:i]] * self.none + ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(self.keys)
        self.keys, self.values = self.keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order]
        self.single = np.array([ranks[bytes([i])] for i in range(256)])

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, ``none`` where there is none or an end is -1."""
        keys = np.where((a < 0) | (b < 0), -1, a * self.none + b)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.none)

    def merge_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces at once, one merge of each per step: their ids in one array, and how many each has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max()) + 1
        ids = np.full((len(pieces), width), -1)
        ids[np.arange(width) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        live, now = np.arange(len(pieces)), ids.copy()
        rank = self.rank(now[:, :-1], now[:, 1:])
        columns = np.arange(width)
        while len(live):
            at = rank.argmin(1)
            low = rank[np.arange(len(live)), at]
            done = low == self.none
            if done.any():
                ids[live[done]] = now[done]
                live, now, rank, at, low = live[~done], now[~done], rank[~done], at[~done], low[~done]
            row = np.arange(len(live))
            # What stands right of the merged pair moves one place to the left.
            moved = np.minimum(columns + (columns > at[:, None]), width - 1)
            now, rank = np.take_along_axis(now, moved, 1), np.take_along_axis(rank, np.minimum(moved[:, :-1], width - 2), 1)
            now[row, at] = low
            rank[row, at] = self.rank(low, now[row, at + 1])
            left = at > 0
            rank[row[left], at[left] - 1] = self.rank(now[row[left], at[left] - 1], low[left])
        kept = ids >= 0
        return ids[kept], kept.sum(1)

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap and a linked list, for a piece of any length."""
        ranks, parts = self.ranks, [piece[i : i + 1] for i in range(len(piece))]
        right, left = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = right[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, b""
            right[i] = right[j]
            if right[i] < len(parts):
                left[right[i]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y < len(parts) and parts[x] + parts[y] in ranks:
                    heapq.heappush(heap, (ranks[parts[x] + parts[y]], x, parts[x] + parts[y]))
        return [ranks[p] for p in parts if p]


class Vocabulary:
    """The byte strings of a rank file, with a cache of merged pieces."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.merges = Merges(ranks)
        self.written: np.ndarray | None = None
        self.forget()

    def decimals(self) -> np.ndarray:
        """The decimal form of every id."""
        if self.written is None:
            self.written = np.array([b"%d" % i for i in range(len(self.lengths))], object)
        return self.written

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes[_spread(self.places[ids], self.lengths[ids])].tobytes()

    def forget(self) -> None:
        # The number of each known piece, and where its ids begin and end.
        self.pieces: dict[str, int] = {}
        self.ids, self.bounds = array("i"), array("q", [0])

    def learn(self, pieces: set[str]) -> None:
        """Merge new pieces and remember their ids."""
        short, long = [], []
        for piece in pieces:
            (short if len(piece) < LONG_PIECE // 4 else long).append(piece)
        for i in range(0, len(short), 1 << 14):
            some = short[i : i + (1 << 14)]
            ids, counts = self.merges.merge_short([p.encode("utf-8") for p in some])
            self._remember(some, ids, counts)
        for piece in long:
            ids = self.merges.merge_long(piece.encode("utf-8"))
            self._remember([piece], np.array(ids), np.array([len(ids)]))

    def _remember(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.pieces.update(zip(pieces, range(len(self.pieces), len(self.pieces) + len(pieces))))
        self.bounds.frombytes((np.cumsum(counts) + self.bounds[-1]).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.int32).tobytes())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end in it."""
        if len(self.pieces) > CACHED:
            self.forget()
        joined = "\n".join(texts) + "\n"
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = piece_starts(joined, ends)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        # A piece ends where the next one starts or, if that is sooner, with its text.
        stops = np.minimum(np.append(starts[1:], len(joined)), ends[np.searchsorted(ends, starts)])
        cut = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        numbers = np.fromiter(map(self.pieces.get, cut, repeat(-1)), np.int64, len(cut))
        new = np.flatnonzero(numbers < 0).tolist()
        self.learn({cut[i] for i in new})
        numbers[new] = [self.pieces[cut[i]] for i in new]
        # Copies, as the arrays cannot grow while something looks into them.
        bounds, pool = np.array(self.bounds, np.int64), np.array(self.ids, np.int32)
        counts = bounds[numbers + 1] - bounds[numbers]
        per_piece = np.concatenate(([0], np.cumsum(counts)))
        return pool[_spread(bounds[numbers], counts)], np.concatenate(([0], per_piece[np.searchsorted(starts, ends)]))


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begins[0], begins[0] + 1, ... for each count in turn."""
    ends = np.cumsum(counts)
    return np.repeat(begins - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once per Python process."""
    return Vocabulary(path)


def encode(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``tokens``: its ids and the byte where each one starts.

    Another column called ``tokens`` is refused.  Results leave a task in
    small batches, as tokens take more room than their text.
    """

    def tokens(words: Vocabulary, texts: list[str]) -> list[pa.Array]:
        ids, ends = words.encode(texts)
        begins = np.concatenate(([0], np.cumsum(words.lengths[ids])))
        offsets = (begins[:-1] - np.repeat(begins[ends[:-1]], np.diff(ends))).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (ids, offsets)]
        return [pa.StructArray.from_arrays(lists, ["ids", "offsets"])]

    return _with_columns(docs, path, text_col, [StructField("tokens", TOKENS)], tokens)


def round_trip(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by n_tokens, ids_sha256 and decoded_sha256.

    Each text is encoded, decoded and hashed where it lies, so no tokens leave
    the task.  The digests are of the decimal ids joined by spaces and of the
    decoded bytes.
    """

    def digests(words: Vocabulary, texts: list[str]) -> list[pa.Array]:
        ids, ends = words.encode(texts)
        decimal, counts, spans = words.decimals(), np.diff(ends), zip(ends[:-1].tolist(), ends[1:].tolist())
        hashes = [[], []]
        for a, b in spans:
            own = ids[a:b]
            hashes[0].append(hashlib.sha256(b" ".join(decimal[own].tolist())).hexdigest())
            hashes[1].append(hashlib.sha256(words.decode(own)).hexdigest())
        return [pa.array(counts, pa.int64()), *[pa.array(h, pa.string()) for h in hashes]]

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    return _with_columns(docs, path, text_col, fields, digests)


def _with_columns(
    docs: DataFrame, path: str, text_col: str, fields: list[StructField], make: Callable[[Vocabulary, list[str]], list[pa.Array]]
) -> DataFrame:
    """``docs`` with the text replaced by what ``make`` returns for a group of texts.

    Equal texts of a group are encoded once.
    """
    others, new = [c for c in docs.columns if c != text_col], [f.name for f in fields]
    if clash := sorted(set(new) & set(others)):
        raise ValueError(f"columns already exist: {', '.join(clash)}")

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            lengths, at = pc.utf8_length(batch.column(len(others))).fill_null(0).to_numpy(zero_copy_only=False), 0
            for count in _group_sizes(lengths):
                part, at = batch.slice(at, count), at + count
                texts = part.column(len(others)).fill_null("").dictionary_encode()
                made = make(words, texts.dictionary.to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], *[m.take(texts.indices) for m in made]], [*others, *new])
        # Freed buffers go back to the system, as the process waits for other work with what it holds.
        pa.default_memory_pool().release_unused()

    schema = StructType([*[docs.schema[c] for c in others], *fields])
    return docs.select(*[F.col(f"`{c}`") for c in others], F.col(text_col).alias("text")).mapInArrow(added, schema)


def decoder(path: str) -> Callable[[Column], Column]:
    """A function from encoded (ids, offsets) to the bytes of the text."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        words = vocabulary(path)
        out = []
        for row in range(len(column)):
            ids, offsets = column[row]["ids"], column[row]["offsets"]
            if not ids.is_valid or not len(ids):
                out.append(b"")
                continue
            ids, offsets = ids.values.to_numpy(), offsets.values.to_numpy()
            lengths = words.lengths[ids]
            text = np.empty(int(offsets[-1] + lengths[-1]), np.uint8)
            text[_spread(offsets.astype(np.int64), lengths)] = words.bytes[_spread(words.places[ids], lengths)]
            out.append(text.tobytes())
        return pa.array(out, pa.binary())

    return decode


def _group_sizes(lengths: np.ndarray) -> Iterator[int]:
    """How many consecutive texts make up about one block of characters, again and again."""
    count = size = 0
    for length in lengths.tolist():
        count, size = count + 1, size + length + 1
        if size >= BLOCK:
            yield count
            count = size = 0
    if count:
        yield count
