"""Toxicity scores from a small bidirectional recurrent network.

A word enters the network as the sum of an embedding of its own, if the
training texts made it known, and of its characters' embeddings (hashed
trigrams).  Two gated recurrent layers read a window of words in both
directions, attention pools their states, and one unit scores the window.
All overlapping windows of a text are scored; the highest score, calibrated on
the training texts, is the text's.

The network is trained in numpy on a bounded sample of labelled texts: at most
``PER_LABEL`` of each label, chosen by a hash of the text, equal texts once.  A
text of more than ``LONGEST_TEXT`` characters gives evenly spaced passages if its
label is 0; with label 1 it is left out, as nothing tells which passage earned the
label.  Scoring reads every text whole.

Defined cases: a text that is null or has no words scores 0; labels other than
0 and 1, null included, are not learned from; with only one label to learn
from, every text scores 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.llm.words import words_of
from lexigraph.session import stage_table

PER_LABEL = 1500
LONGEST_TEXT = 30_000
# Passages read from a longer text.
PASSAGES = 10
# Words in a window, and words from one window's start to the next.
WINDOW, STEP = 32, 16
STATES, DIMENSIONS = 8, 12
KNOWN_WORDS, TRIGRAMS = 20_000, 1 << 12
WINDOWS_PER_TEXT, BATCH, EPOCHS, RATE = 12, 256, 4, 0.01
# Small samples are read more often, until the network has taken so many steps.
STEPS = 200
# Words remembered by a Python process, and windows scored at a time.
CACHED, SCORED = 100_000, 2048
# Characters of text that are split into words at a time.
CHARACTERS = 1 << 18


@dataclass
class Network:
    known: dict[str, int]
    weights: dict[str, np.ndarray]
    # Slope and offset that turn a text's highest window score into log-odds.
    slope: float = 1.0
    offset: float = 0.0


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words, each between two marks; and how many each word has."""
    marked = [b"<" + w.encode("utf-8") + b">" for w in words]
    text = np.frombuffer(b"".join(marked) + b"\0\0", np.uint8).astype(np.uint32)
    hashed = ((text[:-2] * 961 + text[1:-1] * 31 + text[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    inside = np.ones(len(hashed), bool)
    ends = np.cumsum(lengths)
    inside[ends - 1] = inside[ends - 2] = False
    return hashed[inside].astype(np.int64), lengths - 2


def inputs(words: list[str], network: Network) -> tuple[np.ndarray, tuple]:
    """What each word gives to the gates of both directions, and what training needs to follow it back."""
    w = network.weights
    own = np.fromiter(map(network.known.get, words, repeat(0)), np.int64, len(words))
    grams, counts = trigrams(words)
    starts = np.cumsum(counts) - counts
    vectors = w["word"][own] + np.add.reduceat(w["gram"][grams], starts, 0) / counts[:, None]
    return vectors @ w["enter"] + w["bias"], (own, grams, counts, vectors)


def read(gates: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray], trace: list | None = None) -> np.ndarray:
    """Window scores from gate inputs (time, window, both directions) and a mask of filled places."""
    time, count, _ = gates.shape
    gates = gates.reshape(time, count, 2, 3 * STATES)
    states = np.empty((time, count, 2, STATES), gates.dtype)
    for way, order in ((0, range(time)), (1, range(time - 1, -1, -1))):
        h, turn = np.zeros((count, STATES), gates.dtype), w["turn"][way]
        for t in order:
            x, u, filled = gates[t, :, way], h @ turn, mask[t]
            # One logistic function for both gates, by way of tanh.
            zr = np.tanh((x[:, : 2 * STATES] + u[:, : 2 * STATES]) * 0.5) * 0.5 + 0.5
            z, r = zr[:, :STATES], zr[:, STATES:]
            n = np.tanh(x[:, 2 * STATES :] + r * u[:, 2 * STATES :])
            if trace is not None:
                trace.append((way, t, h, z, r, n, u[:, 2 * STATES :]))
            h = h + filled * ((1 - z) * (n - h))
            states[t, :, way] = h
    states = states.reshape(time, count, 2 * STATES)
    attention = np.exp(states @ w["look"]) * mask[:, :, 0]
    attention /= attention.sum(0)
    pooled = np.einsum("tb,tbh->bh", attention, states)
    if trace is not None:
        trace.append((states, attention, pooled))
    return pooled @ w["out"] + w["base"]


def gradients(slopes: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray], trace: list) -> tuple[np.ndarray, dict]:
    """Derivatives for the gate inputs and the recurrent weights, given those of the window scores."""
    states, attention, pooled = trace.pop()
    grads = {"out": pooled.T @ slopes, "base": slopes.sum(keepdims=True), "turn": np.zeros_like(w["turn"])}
    to_pooled = slopes[:, None] * w["out"]
    pull = np.einsum("tbh,bh->tb", states, to_pooled)
    pull = attention * (pull - (attention * pull).sum(0))
    grads["look"] = np.einsum("tb,tbh->h", pull, states)
    to_states = (attention[:, :, None] * to_pooled + pull[:, :, None] * w["look"]).reshape(*mask.shape[:2], 2, STATES)
    to_gates = np.zeros((*mask.shape[:2], 2, 3 * STATES), states.dtype)
    carried = [np.zeros_like(to_states[0, :, 0]) for _ in range(2)]
    for way, t, h, z, r, n, un in reversed(trace):
        d = carried[way] + to_states[t, :, way]
        inner = d * mask[t]
        dn = inner * (1 - z) * (1 - n * n)
        dz = inner * (h - n) * z * (1 - z)
        dr = dn * un * r * (1 - r)
        to_gates[t, :, way] = np.concatenate((dz, dr, dn), 1)
        du = np.concatenate((dz, dr, dn * r), 1)
        grads["turn"][way] += h.T @ du
        carried[way] = d - inner * (1 - z) + du @ w["turn"][way].T
    return to_gates.reshape(*mask.shape[:2], -1), grads


def windows(length: int) -> list[tuple[int, int]]:
    """Begin and end of all overlapping windows over so many words; the last one ends with the text."""
    last = max(0, length - WINDOW)
    return [(a, min(length, a + WINDOW)) for a in [*range(0, last, STEP), last]] if length else []


def _laid_out(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places (time, window) and mask for windows given by begin and end."""
    places = spans[:, 0] + np.arange(WINDOW)[:, None]
    filled = places < spans[:, 1]
    return np.where(filled, places, 0), filled[:, :, None].astype(np.float32)


def score_windows(gates: np.ndarray, words: np.ndarray, spans: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """The score of every window, given by begin and end among word numbers that are rows of ``gates``."""
    scores = []
    for i in range(0, len(spans), SCORED):
        places, mask = _laid_out(spans[i : i + SCORED])
        scores.append(read(gates[words[places]], mask, w))
    return np.concatenate(scores)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", seed: int = 0
) -> Network | None:
    """Learn from the documents that ``labels`` marks; None if only one label occurs."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample, totals = _sample(texts, labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")))
    if len(totals) < 2:
        return None
    # Words become numbers, so that a text takes little room while the network learns.
    numbers: dict[str, int] = {}
    texts = [
        np.array([numbers.setdefault(w, len(numbers)) for w in words_of(text.as_py())], np.int32) for text in sample.column("text")
    ]
    labels = sample.column("label").to_numpy()[[len(t) > 0 for t in texts]]
    texts = [t for t in texts if len(t)]
    if len(set(labels.tolist())) < 2:
        return None
    rng = np.random.default_rng(seed)
    words = np.array(list(numbers), object)
    in_texts = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=len(words))
    common = [i for i in np.argsort(-in_texts, kind="stable")[:KNOWN_WORDS].tolist() if in_texts[i] > 4]
    network = Network({words[i]: n + 1 for n, i in enumerate(common)}, _start(len(common) + 1, rng))
    flat, spans = np.concatenate(texts), _spans([len(t) for t in texts])
    _fit(network, words, flat, spans, labels, rng)
    tops = np.array([x.max() for x in _scores(network, words, flat, spans)])
    shares = np.array([totals[label] / (labels == label).sum() for label in (0, 1)])
    network.slope, network.offset = _calibrate(tops, labels, shares[labels])
    return network


def _sample(texts: DataFrame, labels: DataFrame) -> tuple[pa.Table | None, dict[int, int]]:
    """(text, label) rows to learn from, and how many different texts each label has.

    The draw sees ids, hashes and labels only; texts are read again for the few
    rows drawn, whose ids are sent to every task.
    """
    hashed = texts.select("id", F.xxhash64("text").alias("h"), (F.length("text") > LONGEST_TEXT).alias("long"))
    marked = hashed.join(labels.where("label in (0, 1)"), "id").where("label = 0 or not long")
    distinct = stage_table(marked.groupBy("label", "h").agg(F.min("id").alias("id")), "labelled-texts")
    totals = {r.label: r.n for r in distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        return None, totals
    # Thinned by hash first, so that the exact cut sees about as few rows however many there are.
    rate = F.when(F.col("label") == 1, min(1.0, 2 * PER_LABEL / totals[1])).otherwise(min(1.0, 2 * PER_LABEL / totals[0]))
    thinned = distinct.where(F.pmod("h", F.lit(1 << 20)) < rate * (1 << 20))
    order = Window.partitionBy("label").orderBy("h")
    drawn = stage_table(thinned.withColumn("k", F.row_number().over(order)).where(F.col("k") <= PER_LABEL), "drawn-texts")
    part = F.floor(F.length("text") / PASSAGES).cast("int")
    passages = [F.substring("text", i * part + 1, F.lit(LONGEST_TEXT // PASSAGES)) for i in range(PASSAGES)]
    short = F.when(F.length("text") > LONGEST_TEXT, F.concat_ws(" ", *passages)).otherwise(F.col("text"))
    found = texts.withColumn("h", F.xxhash64("text")).join(F.broadcast(drawn), ["id", "h"])
    return found.select("label", "k", short.alias("text")).dropDuplicates(["label", "k"]).orderBy("label", "k").toArrow(), totals


def _spans(lengths: list[int]) -> list[np.ndarray]:
    """The windows of texts that follow one another, by begin and end among all their words."""
    begins = np.cumsum([0, *lengths[:-1]])
    return [np.array(windows(n)) + b for n, b in zip(lengths, begins)]


def _scores(network: Network, words: np.ndarray, flat: np.ndarray, spans: list[np.ndarray]) -> list[np.ndarray]:
    """The window scores of each text."""
    gates = np.concatenate([inputs(words[i : i + 8192].tolist(), network)[0] for i in range(0, len(words), 8192)])
    scores = score_windows(gates, flat, np.concatenate(spans), network.weights)
    return np.split(scores, np.cumsum([len(s) for s in spans])[:-1])


def _start(words: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {
        "word": (words, DIMENSIONS), "gram": (TRIGRAMS, DIMENSIONS), "enter": (DIMENSIONS, 6 * STATES), "bias": (6 * STATES,),
        "turn": (2, STATES, 3 * STATES), "look": (2 * STATES,), "out": (2 * STATES,), "base": (1,),
    }
    scale = {"bias": 0.0, "base": 0.0, "word": 0.1, "gram": 0.1}
    return {k: (rng.standard_normal(s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}


def _fit(network: Network, words: np.ndarray, flat: np.ndarray, spans: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> None:
    """Every window first learns its text's label; later only the windows that score highest in their text do."""
    w = network.weights
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    epoch = 0
    while epoch < EPOCHS or step < STEPS:
        if epoch < EPOCHS // 2 or step < STEPS // 2:
            drawn = [s[rng.permutation(len(s))[:WINDOWS_PER_TEXT]] for s in spans]
        else:
            drawn = [s[np.argsort(-x)[:2]] for s, x in zip(spans, _scores(network, words, flat, spans))]
        chosen, owner = np.concatenate(drawn), np.repeat(np.arange(len(drawn)), [len(s) for s in drawn])
        order, epoch = rng.permutation(len(chosen)), epoch + 1
        for i in range(0, len(order), BATCH):
            step += 1
            places, mask = _laid_out(chosen[order[i : i + BATCH]])
            used, at = np.unique(flat[places.ravel()], return_inverse=True)
            gates, (own, grams, counts, vectors) = inputs(words[used].tolist(), network)
            trace: list = []
            scores = read(gates[at].reshape(*places.shape, -1), mask, w, trace)
            errors = (1 / (1 + np.exp(-scores)) - labels[owner[order[i : i + BATCH]]]).astype(np.float32) / len(scores)
            to_gates, grads = gradients(errors, mask, w, trace)
            by_word = np.argsort(at, kind="stable")
            firsts = np.searchsorted(at[by_word], np.arange(len(used)))
            to_words = np.add.reduceat(to_gates.reshape(len(at), -1)[by_word], firsts, 0)
            to_vectors = to_words @ w["enter"].T
            grads |= {"enter": vectors.T @ to_words, "bias": to_words.sum(0), "word": np.zeros_like(w["word"]), "gram": np.zeros_like(w["gram"])}
            np.add.at(grads["word"], own, to_vectors)
            np.add.at(grads["gram"], grams, np.repeat(to_vectors / counts[:, None], counts, 0).astype(np.float32))
            for k, g in grads.items():  # Adam
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                w[k] -= (RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def _calibrate(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one value."""
    x = np.stack((scores, np.ones_like(scores)), 1).astype(np.float64)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 1e-3 * fit
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(fit[0]), float(fit[1])


class Scorer:
    """Scores windows with a network and remembers the gate inputs of words."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.gates = np.zeros((1 << 16, 6 * STATES), np.float32)

    def _numbers(self, words: list[str]) -> np.ndarray:
        if len(self.places) > CACHED:
            self.forget()
        at = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            new, known = list({words[i] for i in missing}), len(self.places)
            self.places.update(zip(new, range(known, known + len(new))))
            while len(self.gates) < known + len(new):
                self.gates = np.concatenate((self.gates, np.zeros_like(self.gates)))
            self.gates[known : known + len(new)] = inputs(new, self.network)[0]
            at[missing] = [self.places[words[i]] for i in missing]
        return at

    def highest(self, texts: list[list[str]]) -> np.ndarray:
        """The highest window score of each text; every text has words."""
        tops = []
        for group in _groups(texts):
            counts, spans, begin = [], [], 0
            for text in group:
                own = windows(len(text))
                counts.append(len(own))
                spans += [(a + begin, b + begin) for a, b in own]
                begin += len(text)
            numbers = self._numbers([w for t in group for w in t])
            scores = score_windows(self.gates, numbers, np.array(spans), self.network.weights)
            tops.append(np.maximum.reduceat(scores, np.cumsum(counts) - counts))
        return np.concatenate(tops) if tops else np.zeros(0)


def _groups(texts: list[list[str]]) -> Iterator[list[list[str]]]:
    """Consecutive texts of about 100,000 words together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > 100_000:
            yield group
            group, size = [], 0
    if group:
        yield group


def scorer(spark: SparkSession, network: Network | None) -> Callable[[Column], Column]:
    """A function from a text column to a score between 0 and 1."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network = shared.value
        model = Scorer(network) if network else None
        for texts in batches:
            scores = np.zeros(len(texts))
            # A word takes far more room than its letters, so few texts are split at a time.
            ends = np.cumsum(texts.str.len().fillna(0).to_numpy(np.int64)) // CHARACTERS
            for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1) if model else ():
                words = {k: w for k in some.tolist() if (w := words_of(texts.iat[k] or ""))}
                odds = network.slope * model.highest(list(words.values())) + network.offset
                scores[list(words)] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pd.Series(scores)
            # Freed buffers go back to the system, as the process waits for other work with what it holds.
            pa.default_memory_pool().release_unused()

    return score
