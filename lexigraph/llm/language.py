"""Language identification by piece probabilities summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm adds up the
probabilities of all of them, so no single segmentation has to be chosen.  The
probabilities are learned from labelled texts by expectation maximisation:
word counts per language are gathered over all texts with partial aggregation,
each round sums the expected uses of every piece over all segmentations, and
rounds go on until the likelihood of the words settles.

A text's score is the posterior probability of the winning language under
equal priors.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
of languages with equal scores the first in code point order wins; labelled
texts without letters teach nothing; with no labelled text at all, every text
is ``und``.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.words import words_of
from lexigraph.session import stage_table

PIECE_FILE = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
# Words are runs of lower-case letters after a space, so no other piece can be part of one.
IN_WORD = re.compile(rb" ?[a-z\x80-\xff]*")
# Learning ends once a round raises the log-likelihood by a smaller share than this.
SETTLED = 0.01
# Multiplier of the rolling hash, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
# Words scored at a time, cells of their common table, and words remembered by a Python process.
BATCH = 1 << 13
CELLS = 1 << 24
CACHED = 250_000
# Added to every piece's expected count.
SMOOTHING = 0.1


class Pieces:
    """The pieces of a rank file that can occur in a word, found by a rolling hash."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            found = [p for p in (base64.b64decode(line.split()[0]) for line in lines) if IN_WORD.fullmatch(p)]
        self.count, self.longest = len(found), max(map(len, found))
        hashes = np.array([reduce(lambda h, byte: (h * BASE + byte + 1) % 2**64, p, 0) for p in found], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        # Most substrings are no piece: a bit per hash prefix rules them out.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes >> np.uint64(44)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        out = np.full(hashes.shape, -1, np.int32)
        maybe = np.nonzero(self.seen[hashes >> np.uint64(44)])
        wanted = hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, wanted), self.count - 1)
        out[maybe] = np.where(self.hashes[at] == wanted, self.order[at], -1)
        return out


@cache
def pieces(path: str) -> Pieces:
    return Pieces(path)


def batches_of(words: list[str], known: Pieces) -> Iterator[slice]:
    """Cuts ``words``, shortest first, into runs whose common table stays within ``CELLS``."""
    start = 0
    while start < len(words):
        size = min(BATCH, len(words) - start)
        while size > 1 and size * _cells(words[start + size - 1], known) > CELLS:
            size //= 2
        yield slice(start, start + size)
        start += size


def _cells(word: str, known: Pieces) -> int:
    """The most cells that a word needs, at four bytes a letter."""
    width = 4 * len(word) + 2
    return width * min(width, known.longest + 1)


def lattice(words: list[str], known: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece that ends at byte ``t`` of a word with length ``k``, or -1, at [t, k, word]; and the words' lengths.

    A word starts with a space, as pieces at the beginning of words do.
    """
    coded = [b" " + w.encode("utf-8") for w in words]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    width = int(lengths.max())
    text = np.zeros((len(coded), width), np.uint64)
    text[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint64) + np.uint64(1)
    so_far = np.zeros((width + 1, len(coded)), np.uint64)
    for t in range(width):
        so_far[t + 1] = so_far[t] * np.uint64(BASE) + text[:, t]
    longest = min(width, known.longest)
    table = np.full((width + 1, longest + 1, len(coded)), -1, np.int32)
    for k in range(1, longest + 1):
        hashes = so_far[k:] - so_far[:-k] * np.uint64(pow(BASE, k, 2**64))
        inside = np.arange(k, width + 1)[:, None] <= lengths
        table[k:, k] = np.where(inside, known.numbers(hashes), -1)
    return table, lengths


def _all_ways(terms: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``rows``, which are sorted; the logarithm of each one's summed exponentials; and every term's share of its sum."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(first, append=len(rows))
    top = np.maximum.reduceat(terms, first, 0)
    parts = np.exp(terms - np.repeat(top, sizes, 0))
    sums = np.add.reduceat(parts, first, 0)
    return rows[first], top + np.log(sums), parts / np.repeat(sums, sizes, 0)


def forward(table: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Log-probability of the first t bytes of each word in each language, over all segmentations.

    Probabilities of long words are too small for a float, their logarithms are not.
    """
    chances = np.log(model)
    alpha = np.full((table.shape[0], table.shape[2], model.shape[1]), -np.inf)
    alpha[0] = 0.0
    for t in range(1, table.shape[0]):
        rows, k = np.nonzero(table[t].T >= 0)
        reached, sums, _ = _all_ways(alpha[t - k, rows] + chances[table[t, k, rows]], rows)
        alpha[t, reached] = sums
    return alpha


def expected_counts(words: list[str], languages: np.ndarray, counts: np.ndarray, model: np.ndarray, known: Pieces) -> tuple[np.ndarray, float]:
    """Expected uses of every piece, by language, over all segmentations of counted words; and the words' log-likelihood."""
    table, lengths = lattice(words, known)
    # Each word counts for one language only, whose probabilities are picked as they are needed.
    size, every = len(words), np.arange(len(words))
    chances = np.log(model)
    alpha = np.full((table.shape[0], size), -np.inf)
    alpha[0] = 0.0
    steps = []
    for t in range(1, table.shape[0]):
        rows, k = np.nonzero(table[t].T >= 0)
        piece = table[t, k, rows]
        reached, sums, shares = _all_ways(alpha[t - k, rows] + chances[piece, languages[rows]], rows)
        alpha[t, reached] = sums
        steps.append((t, k, rows, piece.astype(np.int64) * model.shape[1] + languages[rows], shares))
    # How often a piece is expected to end at each byte, followed back from the ends of the words.
    ending = np.zeros((table.shape[0], size))
    ending[lengths, every] = counts
    cells, uses = [], []
    for t, k, rows, cell, shares in reversed(steps):
        used = ending[t, rows] * shares
        np.add.at(ending, (t - k, rows), used)
        cells.append(cell)
        uses.append(used)
    expected = np.bincount(np.concatenate(cells), np.concatenate(uses), model.size).reshape(model.shape)
    return expected, float(alpha[lengths, every] @ counts)


def count_words(labelled: DataFrame) -> DataFrame:
    """lang, word, n over all rows of (text, lang)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts.setdefault(lang, Counter()).update(words_of(text))
            if sum(map(len, counts.values())) > CACHED:
                yield from _rows(counts)
                counts = {}
        yield from _rows(counts)

    return labelled.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _rows(counts: dict[str, Counter]) -> Iterator[pd.DataFrame]:
    for lang, words in counts.items():
        yield pd.DataFrame({"lang": lang, "word": list(words.keys()), "n": list(words.values())})


def learn(labelled: DataFrame, path: str, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and their piece probabilities, one row per piece, from all labelled texts."""
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    words = stage_table(count_words(texts), "word-counts")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    model = np.full((pieces(path).count, len(languages)), 1.0 / pieces(path).count)
    before, likelihood = -np.inf, -np.inf
    while languages and (np.isinf(before) or likelihood - before > SETTLED * abs(before)):
        before = likelihood
        # One row per used piece and language: bounded by the vocabulary.
        found = _expected(words, languages, model, path).groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas()
        likelihood = found.loc[found["piece"] < 0, "uses"].sum()
        uses = found[found["piece"] >= 0]
        counts = np.full(model.shape, SMOOTHING)
        counts[uses["piece"], uses["language"]] += uses["uses"]
        model = counts / counts.sum(0)
    return languages, model


def _expected(words: DataFrame, languages: list[str], model: np.ndarray, path: str) -> DataFrame:
    """piece, language, uses; the rows of piece -1 hold the log-likelihood instead."""
    shared = words.sparkSession.sparkContext.broadcast(model)
    number = {lang: i for i, lang in enumerate(languages)}

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses, likelihood = np.zeros(shared.value.shape), 0.0
        for batch in batches:
            batch = batch.iloc[np.argsort(batch["word"].str.len())]
            for part in batches_of(batch["word"].tolist(), pieces(path)):
                some = batch.iloc[part]
                of = some["lang"].map(number).to_numpy()
                expected, fit = expected_counts(some["word"].tolist(), of, some["n"].to_numpy(), shared.value, pieces(path))
                uses += expected
                likelihood += fit
        piece, language = np.nonzero(uses)
        yield pd.DataFrame({"piece": piece, "language": language, "uses": uses[piece, language]})
        yield pd.DataFrame({"piece": [-1], "language": [0], "uses": [likelihood]})

    return words.mapInPandas(expect, "piece long, language long, uses double")


class Scorer:
    """Log-probabilities of words in every language, remembered by word."""

    def __init__(self, model: np.ndarray, path: str) -> None:
        self.model, self.known = model, pieces(path)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, self.model.shape[1]))

    def log_likelihoods(self, texts: list[list[str]]) -> np.ndarray:
        """Summed over the words of each text."""
        if len(self.places) > CACHED:
            self.forget()
        words = [w for text in texts for w in text]
        at = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0).tolist()
        # Words of like length waste no room in a common table.
        new = sorted({words[i] for i in missing}, key=len)
        found = [self.scores]
        for part in batches_of(new, self.known):
            table, lengths = lattice(new[part], self.known)
            found.append(forward(table, self.model)[lengths, np.arange(len(lengths))])
        self.places.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
        self.scores = np.concatenate(found)
        at[missing] = [self.places[words[i]] for i in missing]
        sums = np.zeros((len(texts), self.model.shape[1]))
        counts = np.array([len(t) for t in texts])
        filled = counts > 0
        if filled.any():
            sums[filled] = np.add.reduceat(self.scores[at], (np.cumsum(counts) - counts)[filled], 0)
        return sums


def identifier(docs: DataFrame, languages: list[str], model: np.ndarray, path: str) -> Callable[[Column], Column]:
    """A function from a text column to (lang, score) under a learned model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value, path)
        for texts in batches:
            langs, scores = [], []
            for i in range(0, len(texts), 256):
                some = [words_of(t) if t and languages else [] for t in texts.iloc[i : i + 256]]
                logs = scorer.log_likelihoods(some) if languages else np.zeros((len(some), 1))
                odds = np.exp(logs - logs.max(1, keepdims=True))
                best = odds.argmax(1)
                langs += [languages[b] if words else UNKNOWN for b, words in zip(best, some)]
                scores += [float(1 / total) if words else 0.0 for total, words in zip(odds.sum(1), some)]
            yield pd.DataFrame({"lang": langs, "score": scores})

    return identify
