"""Conversation repair, against a search that keeps whole edit strings."""

import hashlib
import random
import re

import pytest

from lexigraph.llm import conversations

NEW = {"": "u", "s": "u", "u": "a", "a": "u"}
INF = (10**9, "")


def plain_repair(rows):
    """Report and repaired lines of one conversation: the least (cost, edits) for every place and last role."""
    seen, best = set(), {"": (0, "", [])}

    def inserted(found):
        for _ in range(2):
            for last, (cost, edits, lines) in list(found.items()):
                new = (cost + 3, edits + "I", [*lines, f"{'user' if NEW[last] == 'u' else 'assistant'}:"])
                found[NEW[last]] = min(found.get(NEW[last], INF), new)
        return found

    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        after = {}
        for last, (cost, edits, lines) in inserted(best).items():
            options = [(last, 4, "D", [])]
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                options.append((NEW[last], 3 + more, "R", [f"{'user' if NEW[last] == 'u' else 'assistant'}:{text}"]))
                if role[:1] == NEW[last] or (role[:1] == "s" and last == ""):
                    options.append((role[:1], more, "K", [f"{role}:{text}"]))
            for state, price, letter, line in options:
                after[state] = min(after.get(state, INF), (cost + price, edits + letter, lines + line))
        best = after
    ends = inserted(best)
    cost, edits, lines = min(ends.get("", INF), ends.get("a", INF))
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return {**counts, "illegal": illegal, "cost": cost, "audit": edits}, lines


@pytest.mark.parametrize("block", [4096, 7])
def test_repairs_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)  # small blocks cut most conversations
    # Made-up turns with many faults.
    rng = random.Random(block)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "why", "", " \n", "so? \t", "x.", None]
    rows = [(c, t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{t}.") for c in [*range(60), None] for t in range(rng.choice([1, 2, 3, 6, 25]))]
    rows += [(99, None, "user", "a."), (99, 5, "user", "b."), (99, 9, "assistant", "c.")]
    given = spark.createDataFrame([(*r, "mine") for r in rows], "conv_id long, turn long, role string, text string, key string")
    reports, turns = conversations.repair(given.repartition(5))
    digests = {r.key: r.sha256 for r in conversations.turn_digests(turns).collect()}
    found = {r.id: r.asDict() for r in reports.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, report in found.items():
        own = [(" " if r is None else r, " " if x is None else x) for c, _, r, x in rows if c == conv]
        wanted, lines = plain_repair(own)
        assert {k: report[k] for k in wanted} == wanted
        assert digests.get(report["key"]) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
        sound = "".join(line[0] for line in lines)
        assert re.fullmatch("(s?(ua)+)?", sound) and report["gaps"] == (3 if conv == 99 else 0)
    none, no_turns = conversations.repair(given.limit(0))
    assert none.count() == 0 == conversations.turn_digests(no_turns).count()
