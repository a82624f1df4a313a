"""Operators that read texts row by row: tokens, languages, toxicity."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lexigraph.llm import bpe, language, toxicity
from lexigraph.llm.words import words_of

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


@pytest.fixture(scope="module")
def reference(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(count):
    """Made-up texts that mix contractions, white space of many kinds and several scripts."""
    rng = random.Random(5)
    parts = list("abst'''   \n\t\r１２९é!?.,$中\u3000\u00a0😀\U00016D40") + ["'re", "'ll", " 's", "a's", "'D"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(count)]


def test_ids_equal_the_public_tokenizer(rank_file, reference, monkeypatch):
    texts = [*odd_texts(3000), "", " " * 999 + "x", "ab" * 4000, "x" * 5000]
    vocabulary = bpe.Vocabulary(rank_file)
    for block in (bpe.BLOCK, 77):  # a small block cuts texts and pieces in the middle
        monkeypatch.setattr(bpe, "BLOCK", block)
        ids, bounds = vocabulary.encode(texts)
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == reference.encode_ordinary(text), text


def test_round_trip_keeps_offsets_and_extra_columns(spark, rank_file):
    texts = [*odd_texts(50), None, "", "long text " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("other"))
    encoded = bpe.encode(rows, rank_file)
    for r in encoded.withColumn("back", bpe.decoder(rank_file)(F.col("tokens"))).collect():
        assert bytes(r.back).decode() == (texts[r.doc_id] or "") and r.ids == "other"
        assert list(r.tokens.offsets) == sorted(r.tokens.offsets) and len(r.tokens.ids) == len(r.tokens.offsets)
    assert encoded.limit(0).collect() == []


def test_forward_sums_all_segmentations():
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.PIECE_FILE)
    with open(path, "rb") as lines:
        vocabulary = [base64.b64decode(line.split()[0]) for line in lines]
    known = [p for p in vocabulary if language.IN_WORD.fullmatch(p)]
    numbers = {p: i for i, p in enumerate(known)}
    model = np.random.default_rng(0).random((len(known), 2))

    def all_ways(word):
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            sums.append(sum((sums[s] * model[numbers[word[s:end]]] for s in range(end) if word[s:end] in numbers), np.zeros(2)))
        return sums[-1]

    words = ["a", "the", "straße", "ciónmente", "數據", "internationalisation"]
    coded = [b" " + w.encode() for w in words]
    assert all(p in numbers for p in vocabulary if any(p in w for w in coded))
    table, lengths = language.lattice(words, language.pieces(path))
    sums = np.exp(language.forward(table, model)[lengths, np.arange(len(words))])
    assert np.allclose(sums, [all_ways(b" " + w.encode()) for w in words])


def test_languages_on_held_out_texts(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.PIECE_FILE)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    taught, asked = docs.where("doc_id % 4 != 2"), docs.where("doc_id % 4 = 2")
    languages, model = language.learn(taught, path)
    identify = language.identifier(docs, languages, model, path)
    found = asked.select("lang", identify(F.col("text")).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("the " * 50_000,)], "text string")
    assert [r[0].lang for r in odd.select(identify(F.col("text"))).collect()] == ["und", "und", "und", "en"]
    assert language.learn(docs.limit(0), path)[0] == []


def test_long_words_spoil_no_language(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.PIECE_FILE)
    # Made-up texts; the Chinese one is a single run of 64 rare letters.
    chinese = "".join(chr(0x20000 + 7 * i) for i in range(64))
    texts = [("the cat sat on the mat with another cat", "en"), ("le chat est assis sur la table avec un autre chat", "fr")]
    taught = spark.createDataFrame([*texts, (chinese, "zh")], "text string, lang string")
    for rows, known in ((taught, ["en", "fr", "zh"]), (taught.where("lang != 'zh'"), ["en", "fr"])):
        languages, model = language.learn(rows, path)
        assert languages == known and np.isfinite(model).all()
        asked = spark.createDataFrame([(chinese,), (texts[1][0],), ("",), (texts[0][0],)], "text string").coalesce(1)
        found = [r[0] for r in asked.select(language.identifier(asked, languages, model, path)(F.col("text"))).collect()]
        assert [r.lang for r in found[1:]] == ["fr", "und", "en"] and all(0 <= r.score <= 1 for r in found)
        assert found[0].lang == "zh" or "zh" not in known


def test_toxicity_on_held_out_texts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet").drop("quality"), "doc_id")
    english = rows.where("lang = 'en'")
    labels = english.select("doc_id", "toxic")
    network = toxicity.train(english.where("doc_id % 5 != 0"), labels)
    score = toxicity.scorer(spark, network)
    found = english.where("doc_id % 5 = 0").select("toxic", score(F.col("text")).alias("score")).collect()
    ranks = [(a.score > b.score) for a in found if a.toxic for b in found if not b.toxic]
    assert sum(ranks) >= 0.9 * len(ranks)
    odd = spark.createDataFrame([(None,), ("",), ("--",), ("good day " * 30_000,)], "text string").select(score(F.col("text")).alias("s"))
    assert [r.s for r in odd.collect()][:3] == [0.0, 0.0, 0.0] and all(0 <= r.s <= 1 for r in odd.collect())
    assert toxicity.train(english, labels.where("toxic = 0")) is None


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    w = {k: v.astype(float) for k, v in toxicity._start(3, rng).items()}
    gates = rng.standard_normal((toxicity.WINDOW, 3, 6 * toxicity.STATES))
    mask = (np.arange(toxicity.WINDOW)[:, None] < [32, 3, 1])[:, :, None].astype(float)
    pull, trace = rng.random(3), []
    toxicity.read(gates, mask, w, trace)
    to_gates, _ = toxicity.gradients(pull, mask, w, trace)
    for place in [(0, 0, 3), (2, 1, 30), (0, 2, 47), (9, 1, 5)]:
        up, down = gates.copy(), gates.copy()
        up[place] += 1e-6
        down[place] -= 1e-6
        slope = ((toxicity.read(up, mask, w) - toxicity.read(down, mask, w)) * pull).sum() / 2e-6
        assert slope == pytest.approx(to_gates[place], abs=1e-7)


def test_round_trip_digests(spark, rank_file, reference):
    # Made-up texts, one of them twice.
    texts = ["It's 12 o'clock\n\n  now", None, "", "Ünï 中文 😀", "It's 12 o'clock\n\n  now", "a" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for r in bpe.round_trip(rows, rank_file).collect():
        ids = reference.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    with pytest.raises(ValueError):
        bpe.encode(rows.withColumn("tokens", F.lit(1)), rank_file)


def test_words_hold_letters_only():
    assert words_of("Ab½ ² x²y ① Ⅷ été 中文 a1b") == ["ab", "x", "y", "été", "中文", "a", "b"]
