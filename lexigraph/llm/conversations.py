"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A sound conversation opens with at most one system turn and then goes user,
assistant, user, assistant to its end.  Keeping a turn is free, giving it the
role that fits costs 3, deleting it 4 and inserting an empty turn 3; a turn that
breaks off costs 3 more unless it is deleted, and blank turns and repetitions must
go.  Of equally cheap repairs the one whose edits (D, I, K, R) come first in ASCII
order is taken.

The best repair is found backwards: a vector holds, for each of four states, the
cost of repairing everything that follows.  Such vectors are stored only at
checkpoints about the square root of the length apart; walking forwards, each
stretch between two checkpoints is computed again and gives its edits.

Turns are numbered in order over the whole table and cut into blocks of ``BLOCK``
turns, so a conversation of any length is worked on by many tasks.  Where one
reaches over several blocks, each block first gives the costs of crossing it,
which yield the vectors at its borders, and then the state in which it is left.

Defined cases: a null role or text counts as one space; turns are ordered by
``turn``, nulls first, ties by a hash of role and text; a null conversation id is a
conversation of its own; an empty table has no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from lexigraph.operators.ordering import with_global_position
from lexigraph.session import stage_table

BLOCK = 4096
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 3, 4, 3, 3
PRICES = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
WHITE = " \t\n\x0b\f\r"
NEVER = 1 << 40

# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a new or changed turn leads, and where a kept one does by its initial.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
NOWHERE = (None, None, None, None)
# Costs at the end of a conversation: only nothing and an assistant turn may be last.
FINAL = (0, 2 * INSERT, INSERT, 0)
LEGAL_PAIRS = ("su", "ua", "au")

SOUND, CUT, GONE = "k", "t", "d"
REPAIRED = StructType().add("audit", StringType()).add("made", ArrayType(StringType())).add("cost", LongType()).add("illegal", LongType())


def _before(after: tuple, initial: str, mark: str) -> tuple:
    """The cost vector before a turn, from that after it."""
    more = BROKEN if mark == CUT else 0
    kept, costs = KEPT.get(initial, NOWHERE), []
    for state in range(4):
        best = DELETE + after[state]
        if mark != GONE:
            best = min(best, REROLE + more + after[NEXT[state]])
            if kept[state] is not None:
                best = min(best, KEEP + more + after[kept[state]])
        costs.append(best)
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


def costs_before(initials: str, marks: str, after: tuple) -> tuple:
    """The cost vector before a run of turns."""
    for initial, mark in zip(reversed(initials), reversed(marks)):
        after = _before(after, initial, mark)
    return after


def walk(initials: str, marks: str, after: tuple, state: int) -> tuple[list[str], int]:
    """The edits of each turn, inserted ones first, and the state they lead to."""
    stride, size = isqrt(len(initials)) + 1, len(initials)
    stored = {size: after}
    for begin in range((size - 1) // stride * stride, -1, -stride):
        end = min(size, begin + stride)
        stored[begin] = costs_before(initials[begin:end], marks[begin:end], stored[end])
    edits = []
    for begin in range(0, size, stride):
        end = min(size, begin + stride)
        vectors = [stored[end]]
        for i in range(end - 1, begin - 1, -1):
            vectors.append(_before(vectors[-1], initials[i], marks[i]))
        vectors.reverse()
        for i in range(begin, end):
            now, then, own = vectors[i - begin], vectors[i - begin + 1], ""
            more, kept = BROKEN if marks[i] == CUT else 0, KEPT.get(initials[i], NOWHERE)
            while True:
                if now[state] == DELETE + then[state]:
                    own += "D"
                    break
                if now[state] == INSERT + now[NEXT[state]]:
                    own, state = own + "I", NEXT[state]
                    continue
                if kept[state] is not None and now[state] == KEEP + more + then[kept[state]]:
                    own, state = own + "K", kept[state]
                    break
                own, state = own + "R", NEXT[state]
                break
            edits.append(own)
    return edits, state


def _judged(turns: DataFrame) -> DataFrame:
    """at, key, turn, initial, mark and the first fault of each placed turn."""
    slim = turns.select(
        "at", "key", "id", "turn", F.left("role", F.lit(1)).alias("initial"), F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("said"),
        F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("last"),
    )
    # A turn repeats another if it isn't the first to say so; positions are unique, so no key is hot.
    firsts = slim.groupBy("key", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    judged = slim.join(firsts, "at", "left").withColumn("fault", fault)
    mark = F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), GONE).otherwise(SOUND)
    # A role may be empty, but each turn needs one character.
    initial = F.when(F.col("initial") == "", " ").otherwise(F.col("initial"))
    return judged.select("at", "key", "id", "turn", initial.alias("initial"), mark.alias("mark"), "fault")


@F.pandas_udf(ArrayType(LongType()))
def _crossing(initials: pd.Series, marks: pd.Series) -> pd.Series:
    """Costs of crossing a block from each state (row) to each state (column)."""
    ends = [tuple(0 if i == j else NEVER for i in range(4)) for j in range(4)]
    found = [[costs_before(a, b, end) for end in ends] for a, b in zip(initials, marks)]
    return pd.Series([[columns[j][i] for i in range(4) for j in range(4)] for columns in found])


@F.pandas_udf(ArrayType(IntegerType()))
def _leaving(initials: pd.Series, marks: pd.Series, after: pd.Series) -> pd.Series:
    """The state in which a block is left, for each state in which it may be entered."""
    return pd.Series([[walk(a, b, tuple(c), state)[1] for state in range(4)] for a, b, c in zip(initials, marks, after)])


def _borders(blocks: pd.DataFrame) -> pd.DataFrame:
    """The cost vector after each block of one conversation, and the initial before it."""
    blocks = blocks.sort_values("block")
    after, vectors = FINAL, []
    for costs in reversed(blocks["costs"].tolist()):
        vectors.append(list(after))
        after = tuple(min(costs[4 * i + j] + after[j] for j in range(4)) for i in range(4))
    previous = ["", *blocks["last"].tolist()[:-1]]
    return pd.DataFrame({"key": blocks["key"], "block": blocks["block"], "after": vectors[::-1], "previous": previous})


def _entered(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each block of one conversation is entered."""
    blocks = blocks.sort_values("block")
    state, states = START, []
    for leaving in blocks["leaving"]:
        states.append(state)
        state = int(leaving[state])
    return pd.DataFrame({"key": blocks["key"], "block": blocks["block"], "after": blocks["after"], "previous": blocks["previous"], "state": states})


def _long_conversations(blocks: DataFrame) -> DataFrame:
    """key, block, after, previous, state for conversations of several blocks."""
    several = blocks.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    long = stage_table(blocks.join(several, "key", "left_semi"), "long-conversations")
    crossed = long.select("key", "block", _crossing("initials", "marks").alias("costs"), F.right("initials", F.lit(1)).alias("last"))
    borders = crossed.groupBy("key").applyInPandas(_borders, "key string, block long, after array<long>, previous string")
    left = long.join(borders, ["key", "block"]).select("key", "block", "after", "previous", _leaving("initials", "marks", "after").alias("leaving"))
    return stage_table(
        left.groupBy("key").applyInPandas(_entered, "key string, block long, after array<long>, previous string, state int"), "block-borders"
    )


@F.pandas_udf(REPAIRED)
def _repaired(initials: pd.Series, marks: pd.Series, after: pd.Series, state: pd.Series, previous: pd.Series, last: pd.Series) -> pd.DataFrame:
    """Edits and their cost, neighbours out of order, and what stands in each turn's place afterwards.

    The latter is a letter for each turn: ``K`` for a kept one, ``U`` or ``A``
    for one with a new role, ``u`` or ``a`` for an inserted one.
    """
    rows = []
    for own, mark, costs, begin, before, is_last in zip(initials, marks, after, state, previous, last):
        edits, _ = walk(own, mark, tuple(map(int, costs)), begin)
        made, now, cost = [], begin, 0
        for initial, broken, edit in zip(own, mark, edits):
            place = ""
            for letter in edit:
                if letter == "K":
                    place, now = place + "K", KEPT[initial][now]
                elif letter != "D":
                    now = NEXT[now]
                    place += ("UA" if letter == "R" else "ua")[now == ASSISTANT]
            cost += sum(map(PRICES.get, edit)) + (BROKEN if broken == CUT and edit[-1] != "D" else 0)
            made.append(place)
        added = {SYSTEM: "ua", USER: "a"}.get(now, "") if is_last else ""
        made[-1] += added
        pairs = before + own
        illegal = sum(pairs[i : i + 2] not in LEGAL_PAIRS for i in range(len(pairs) - 1))
        rows.append(("".join(edits) + "I" * len(added), made, cost + INSERT * len(added), illegal))
    return pd.DataFrame(rows, columns=["audit", "made", "cost", "illegal"])


def repair(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Reports on all conversations, and their repaired turns.

    Reports have id, key, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbouring roles out of order), cost and audit (the
    initials of all edits).  Turns have key, at and part (their order), role and
    text.  ``key`` is the id as text, so that a null id can be joined.
    """
    id_ = F.col(id_col)
    given = rows.select(
        id_.alias("id"),
        F.when(id_.isNull(), "").otherwise(F.concat(F.lit("="), id_.cast("string"))).alias("key"),
        F.col(turn_col).alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))],
    )
    order = [F.col("key"), F.col("turn").asc_nulls_first(), F.xxhash64("role", "text")]
    turns = stage_table(with_global_position(given, order, "at"), "placed-turns")
    judged = stage_table(_judged(turns), "judged-turns")
    in_order = F.array_sort(F.collect_list(F.struct("at", "initial", "mark")))
    blocks = judged.groupBy("key", F.expr(f"at div {BLOCK}").alias("block")).agg(in_order.alias("turns"))
    blocks = blocks.select(
        "key", "block", F.col("turns.at").alias("at"), F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.mark", "").alias("marks")
    )
    blocks = stage_table(blocks, "conversation-blocks")
    ends = blocks.groupBy("key").agg(F.max("block").alias("end"))
    planned = blocks.join(_long_conversations(blocks), ["key", "block"], "left").join(ends, "key")
    made = _repaired(
        "initials",
        "marks",
        F.coalesce("after", F.array(*map(F.lit, FINAL)).cast("array<long>")),
        F.coalesce("state", F.lit(START)),
        F.coalesce("previous", F.lit("")),
        F.col("block") == F.col("end"),
    )
    edited = stage_table(planned.select("key", "block", "at", made.alias("repaired")).select("key", "block", "at", "repaired.*"), "edited-blocks")
    return _reports(judged, edited), _turns(turns, edited)


def _reports(judged: DataFrame, edited: DataFrame) -> DataFrame:
    faults = [F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    totals = judged.groupBy("key").agg(F.max("id").alias("id"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *faults)
    whole = edited.groupBy("key").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("block", "audit"))).alias("parts")
    )
    return totals.join(whole, "key").select(
        "id", "key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("parts.audit", "").alias("audit")
    )


def _turns(turns: DataFrame, edited: DataFrame) -> DataFrame:
    """key, at, part, role, text of the repaired conversations."""
    made = edited.select(F.explode(F.arrays_zip("at", "made")).alias("t")).select("t.at", "t.made").where("made != ''")
    parts = turns.join(made, "at").select("key", "at", "role", "text", F.posexplode(F.split("made", "")).alias("part", "letter"))
    role = F.when(F.col("letter") == "K", F.col("role")).when(F.lower("letter") == "u", "user").otherwise("assistant")
    text = F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text"))
    return parts.where("letter != ''").select("key", "at", "part", role.alias("role"), text.alias("text"))


def turn_digests(turns: DataFrame) -> DataFrame:
    """key, sha256: each conversation's lines ``role:text``, joined by line feeds and hashed as they stream by.

    A digest has to read its conversation in order, so one task reads it, holding
    a batch at a time.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            keys, found = [], []
            for key, role, text in zip(*[c.to_pylist() for c in batch.columns[:3]]):
                line = f"{role}:{text}".encode()
                if key != now:
                    if digest:
                        keys.append(now)
                        found.append(digest.hexdigest())
                    now, digest = key, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(found, pa.string())], ["key", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["key", "sha256"])

    streamed = turns.repartition("key").sortWithinPartitions("key", "at", "part").select("key", "role", "text")
    return streamed.mapInArrow(hashed, "key string, sha256 string")
