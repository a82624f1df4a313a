"""Benchmark windows in documents, against a plain search."""

import random
import re

from lexigraph.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items):
    """Number of words, hit positions and item ids, by trying every window at every place."""
    have, hit, found = words(text), set(), set()
    for item, body in items:
        own = words(body)
        size = min(10, len(own))
        for a in range(len(own) - size + 1) if own else ():
            for b in range(len(have) - size + 1):
                if have[b : b + size] == own[a : a + size]:
                    hit |= set(range(b, b + size))
                    found.add(item)
    return len(have), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)


def test_contamination_equals_a_plain_search(spark):
    # Made-up texts over a few words, so that partial matches are frequent.
    rng = random.Random(3)
    vocabulary = ["Ab", "b", "c1", "été", "中文", "x" * 300]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))

    items = [(i, text(rng.choice([3, 4, 9, 10, 11, 30]))) for i in range(20)]
    items += [(3, items[5][1]), (50, items[6][1]), (None, text(12)), (60, None), (61, "?!"), (62, "rare"), (63, "rare pair")]
    docs = [(i, text(rng.choice([0, 2, 9, 40, 200]))) for i in range(40)]
    docs += [(100 + i, text(5) + body + text(70)) for i, (_, body) in enumerate(items) if body] + [(1, None), (1, ""), (None, "a RARE pair")]
    got = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    )
    rows = sorted((str(r.id), r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect())
    assert rows == sorted((str(i), *search(t, items)) for i, t in docs)
    none = spark.createDataFrame([], "item_id long, text string")
    clean = decontamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), none)
    assert clean.where("contaminated or n_hit > 0").count() == 0 and clean.count() == len(docs)
    assert decontamination.contamination(spark.createDataFrame([], "doc_id long, text string"), none).count() == 0
