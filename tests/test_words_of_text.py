"""New word candidates and best-path segmentation, against plain searches."""

import math
import random
from collections import Counter

import pytest

from lexigraph.operators import bestpath, newwords
from lexigraph.plans import corpus

LEXICON = "word string, kind string"


def test_new_words_equal_a_plain_count(spark):
    # Made-up texts over a few characters, one of them outside the basic plane.
    rng = random.Random(1)
    texts = ["".join(rng.choice("研究生命起\U00020000 ,a") for _ in range(rng.choice([3, 40, 900]))) for _ in range(30)]
    runs = [r for t in texts for r in "".join(c if c in "研究生命起\U00020000" else " " for c in t).split()]
    counts = Counter(r[i : i + size] for r in runs for size in range(1, 5) for i in range(len(r) - size + 1))
    total = sum(map(len, runs))
    sides = [{}, {}]
    for r in runs:
        for size in (2, 3, 4):
            for i in range(len(r) - size + 1):
                near = (r[i - 1] if i else object(), r[i + size] if i + size < len(r) else object())
                for side, c in zip(sides, near):
                    side.setdefault(r[i : i + size], Counter())[c] += 1

    def entropy(side, s):
        return -sum(c / counts[s] * math.log(c / counts[s]) for c in side[s].values())

    known = {"研究", "生命起"}
    wanted = {
        s: (n, min(math.log(total * n / (counts[s[:i]] * counts[s[i:]])) for i in range(1, len(s))), entropy(sides[0], s), entropy(sides[1], s))
        for s, n in counts.items()
        if len(s) > 1 and n >= 10 and s not in known
    }
    docs = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    lexicon = spark.createDataFrame([(" 研究　", "word"), ("生命起", "stop"), ("", "word")], LEXICON)
    got = {r.word: tuple(r)[1:] for r in newwords.new_word_candidates(docs, lexicon).collect()}
    assert set(got) == set(wanted) and all(got[s] == pytest.approx(wanted[s], abs=1e-9) for s in wanted)
    assert newwords.new_word_candidates(docs.limit(0), lexicon).count() == 0


def all_cuts(text, kinds, words):
    """Every cut as (Han characters outside words, spans of its terms)."""
    cuts = []

    def pick(at, chosen):
        if at == len(text):
            cuts.append(chosen)
            return
        pick(at + 1, chosen)
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in words:
                pick(end, [*chosen, (at, end)])

    pick(0, [])
    for chosen in cuts:
        inside = {i for a, b in chosen for i in range(a, b)}
        spans, outside, i = list(chosen), 0, 0
        while i < len(text):
            if i in inside or kinds[i] == bestpath.OTHER:
                i += 1
            elif kinds[i] == bestpath.HAN:
                spans.append((i, i + 1))
                outside, i = outside + 1, i + 1
            else:
                begin = i
                while i < len(text) and i not in inside and kinds[i] == bestpath.RUN:
                    i += 1
                spans.append((begin, i))
        yield outside, sorted(spans)


def test_best_cut_equals_trying_all():
    rng = random.Random(2)
    kinds_of = {"研": bestpath.HAN, "究": bestpath.HAN, "生": bestpath.HAN, "a": bestpath.RUN, "1": bestpath.RUN, ".": bestpath.OTHER}
    for _ in range(400):
        words = {"".join(rng.choice("研究生a1.") for _ in range(rng.randint(1, 4))) for _ in range(7)}
        text = "".join(rng.choice("研究生a1.") for _ in range(rng.randint(0, 9)))
        kinds = "".join(kinds_of[c] for c in text)
        best = min(all_cuts(text, kinds, words), key=lambda c: (c[0], len(c[1]), [(a, -b) for a, b in reversed(c[1])]))
        assert bestpath.Dictionary(words).cut(text, kinds) == [text[a:b] for a, b in best[1]], (text, words)


def test_best_path_terms(spark):
    words = ["研究", "研究生", "生命", " 起源 ", "IPv6", "3.14"]
    lexicon = spark.createDataFrame([*((w, "word") for w in words), ("的", "stop"), ("", "word")], LEXICON)
    docs = spark.createDataFrame([(1, "研究生命起源"), (2, "的ipV6的xIPv6，3.14，々"), (3, None), (4, " ，")], "id long, text string")
    got = sorted(tuple(r) for r in bestpath.best_path_terms(docs, lexicon, keep=("id",)).collect())
    assert got == [(1, 0, "研究"), (1, 1, "生命"), (1, 2, "起源"), (2, 1, "ipv6"), (2, 3, "xipv6"), (2, 4, "3.14"), (2, 5, "々")]


def test_queries_run_over_odd_tables(spark, odd):
    assert corpus.new_word_candidates(spark, odd).columns == ["word", "n", "cohesion", "left_entropy", "right_entropy"]
    found = corpus.best_path_terms(spark, odd)
    assert found.columns == ["file_name", "line_no", "doc_id", "pos", "term"] and found.count() > 0
    assert found.groupBy("file_name", "line_no", "pos").count().where("count > 1").isEmpty()
