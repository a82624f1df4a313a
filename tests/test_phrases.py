"""Frequent phrases, against a count of all phrases."""

import random
from collections import Counter, defaultdict

from lexigraph.operators import phrases
from lexigraph.operators.phrases import frequent_phrases
from lexigraph.plans import text

LINES = "file_name string, value string"


def counted(lines, least):
    n, files = Counter(), defaultdict(set)
    for file, value in lines:
        words = [w for w in (value or "").split(" ") if w]
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                n[tuple(words[i:j])] += 1
                files[tuple(words[i:j])].add(file)
    part = set()
    for p, c in n.items():
        part.update(q for q in (p[1:], p[:-1]) if n.get(q) == c)
    return {" ".join(p): (len(p), c, len(files[p])) for p, c in n.items() if c >= least and p not in part}


def found(spark, lines, least):
    rows = frequent_phrases(spark.createDataFrame(lines, LINES), least).collect()
    got = {r.phrase: tuple(r)[1:] for r in rows}
    assert len(got) == len(rows)
    return got


def test_a_phrase_within_a_longer_one(spark):
    lines = [("f", "a b c"), ("f", "a  b c d"), ("g", "x a b")]
    assert found(spark, lines, 2) == {"a b": (2, 3, 2), "a b c": (3, 2, 1)}


def test_phrases_equal_a_full_count(spark):
    # Made-up lines: noise over few words, one word over and over, and long passages that lines share in part.
    rng = random.Random(3)
    passage = [f"w{i}" for i in range(45)]
    lines = [(f"f{i % 4}", " ".join(rng.choice("abc") for _ in range(rng.randint(0, 9)))) for i in range(40)]
    lines += [("f0", "z " * 21), ("f1", " z" * 13), ("f2", None), ("f3", ""), ("f3", "   ")]
    lines += [(f"g{i}", " ".join(["q"] * (i % 2) + passage[rng.randint(0, 3) : 45 - i] + ["end"])) for i in range(12)]
    for least in (2, 5):
        assert found(spark, lines, least) == counted(lines, least)


def test_only_places_that_may_recur_are_moved(spark, monkeypatch):
    # Made-up lines: one expression among words that occur once each.
    lines = [("f", f"a{i} b{i} c{i} d{i} set expression here again e{i} f{i} g{i}") for i in range(200)]
    moved = []
    frequent = phrases._frequent
    monkeypatch.setattr(phrases, "_frequent", lambda places, least: moved.append(places.count()) or frequent(places, least))
    assert found(spark, lines, 10) == {"set expression here again": (4, 200, 1)}
    assert sum(moved) <= 210


def test_no_phrases(spark):
    assert found(spark, [("f", "a b"), ("f", "c d")], 2) == {}
    assert found(spark, [("f", None)], 2) == {}


def test_query_over_odd_tables(spark, odd):
    lines = [(r.file_name, r.value) for r in text.text_lines(spark, odd).collect()]
    short = [(f, v) for f, v in lines if len((v or "").split(" ")) < 200]
    assert found(spark, short, 10) == counted(short, 10)
    assert text.frequent_phrases(spark, odd).columns == ["phrase", "n_words", "n", "n_files"]
