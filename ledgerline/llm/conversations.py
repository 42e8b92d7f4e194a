"""Repair of conversations whose turns are damaged, by the cheapest edits.

A sound conversation is empty, or an optional system row and then user and assistant rows in
turn, ending with an assistant row. The edits that lead there are

- K, keep a row (0),
- R, give it the role user or assistant (1),
- D, delete it (2); blank rows and repetitions of an earlier row must go,
- I, insert an empty row of either role (5);

a row that breaks off without a closing mark costs 5 more if it isn't deleted. Of equally cheap
ways the one whose letters come first in ASCII order is taken.

Conversations are streams: rows are dealt by conversation and sorted by turn, and what a task
carries from one Arrow batch to the next is a few numbers. A first stream runs from the last row
to the first and notes the best edit for every state that a conversation may be in there. These
back pointers, four letters a row, go through Spark's own shuffle to a second stream, which runs
forward and follows them. So a conversation of any length needs no more memory than a short one.
Texts take no part in it: they are known by their digests until the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States of a conversation: nothing yet, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a row with this initial; other moves are not allowed.
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The user or assistant row that may come next in each state leads here.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
RENAME, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: Cost of what must be inserted after the last row, by state.
ENDING = (0, 2 * INSERT, INSERT, 0)
MARKS = r"[.!?][\x20\x09-\x0D]*\z"
PLAN = "place long, role string, digest binary, fault string, legal boolean"


def find_faults(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every row's place in its conversation and its first fault, without its text.

    Returns conv_id, turn, place (from 1), role, digest (SHA-256 of the text), fault (blank,
    duplicate, truncated or null) and legal (whether its role may follow the one before it).
    Rows stand by turn, null first; those of one turn by role and digest. A null role or text
    is an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = rows.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"), (~text.rlike(r"[^\x20\x09-\x0D]")).alias("_blank"), (~text.rlike(MARKS)).alias("_broken"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("_blank"), "blank").when(F.col("_again"), "duplicate").when(F.col("_broken"), "truncated")
    whole = Window.partitionBy("conv_id").orderBy(*order)
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(whole), F.left("role", F.lit(1)))
    return slim.withColumn("_again", again).select(
        "conv_id", "turn", F.row_number().over(whole).cast("long").alias("place"), "role", "digest", fault.alias("fault"),
        F.coalesce(pair.isin("su", "ua", "au"), F.lit(True)).alias("legal"))


def best_edits(after: list[int], initial: str, fault: str | None) -> tuple[list[int], str]:
    """Least cost from here on for each state before a row, given those after it, and the edit to begin with."""
    must_go, more = fault in ("blank", "duplicate"), BROKEN if fault == "truncated" else 0
    ways = []
    for state in range(4):
        way = [(DELETE + after[state], "D")]
        if not must_go:
            way.append((RENAME + more + after[NEXT[state]], "R"))
            if (state, initial) in MOVES:
                way.append((more + after[MOVES[state, initial]], "K"))
        ways.append(min(way))
    # Inserting leads to USER or ASSISTANT, and from there at most once to the other.
    user, assistant = min(ways[USER], (INSERT + ways[ASSISTANT][0], "I")), min(ways[ASSISTANT], (INSERT + ways[USER][0], "I"))
    best = [min(ways[START], (INSERT + user[0], "I")), min(ways[SYSTEM], (INSERT + user[0], "I")), user, assistant]
    return [cost for cost, _ in best], "".join(letter for _, letter in best)


def _backward(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each row's back pointers; rows come from the last of a conversation to its first."""
    conversation, costs, begun = None, list(ENDING), False
    for frame in frames:
        pointers, last = [], []
        for key, role, fault in zip(frame["key"], frame["role"], frame["fault"], strict=True):
            ends = not begun or key != conversation
            if ends:
                conversation, costs, begun = key, list(ENDING), True
            costs, letters = best_edits(costs, role[:1], fault)
            pointers.append(letters)
            last.append(ends)
        yield frame.assign(pointers=pointers, last=last)


def follow(state: int, pointers: str, role: str, fault: str | None, last: bool) -> tuple[int, str, list[str], int]:
    """One row's edits by its back pointers: the state after it, their letters, the roles of the rows that stay, their cost."""
    edits, roles, cost = "", [], 0
    while pointers[state] == "I":
        state, edits, cost = NEXT[state], edits + "I", cost + INSERT
        roles.append(NAMES[state])
    letter = pointers[state]
    edits += letter
    if letter == "D":
        cost += DELETE
    else:
        state = MOVES[state, role[:1]] if letter == "K" else NEXT[state]
        roles.append(role if letter == "K" else NAMES[state])
        cost += (letter == "R") * RENAME + (fault == "truncated") * BROKEN
    while last and state in (SYSTEM, USER):
        state, edits, cost = NEXT[state], edits + "I", cost + INSERT
        roles.append(NAMES[state])
    return state, edits, roles, cost


def _forward(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the back pointers; rows come from the first of a conversation to its last."""
    state = START
    for frame in frames:
        found = []
        for place, *row in zip(*(frame[c] for c in ("place", "pointers", "role", "fault", "last")), strict=True):
            state, *edits = follow(START if place == 1 else state, *row)
            found.append(edits)
        edits, roles, costs = zip(*found, strict=True) if found else ((), (), ())
        yield frame.drop(columns=["pointers", "last"]).assign(edits=list(edits), roles=list(roles), cost=list(costs))


def plan_edits(faults: DataFrame) -> DataFrame:
    """The cheapest edits for every conversation of ``find_faults``.

    Adds to each row: edits, the letters of what happens before, to and (on the last row) after
    it; roles, those of the rows that come of it, in order; and cost.
    """
    kind, turn = (faults.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    # As text, ids and turns keep their values in pandas, nulls among them included.
    rows = faults.select(F.col("conv_id").cast("string").alias("key"), F.col("turn").cast("string").alias("turn"), *[f.split(" ")[0] for f in PLAN.split(", ")])
    noted = rows.repartition("key").sortWithinPartitions("key", F.col("place").desc()).mapInPandas(_backward, f"key string, turn string, {PLAN}, pointers string, last boolean")
    planned = noted.repartition("key").sortWithinPartitions("key", "place").mapInPandas(_forward, f"key string, turn string, {PLAN}, edits string, roles array<string>, cost long")
    return planned.select(F.col("key").cast(kind).alias("conv_id"), F.col("turn").cast(turn).alias("turn"), *planned.columns[2:])


def apply_edits(plan: DataFrame, rows: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: conv_id, place, step, role and text, in order of place and step.

    Of rows equal in conversation, role and text only one can stay, so a row that stays finds its
    text by these. The join spreads a long conversation over many tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = rows.select(F.col(id_col).alias("_id"), F.coalesce(F.col(role_col), F.lit("")).alias("_role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("_digest"))
    kept = F.regexp_replace("edits", "D", "")
    steps = plan.where(F.size("roles") > 0).select("conv_id", "place", "role", "digest", kept.alias("kept"), F.posexplode("roles").alias("step", "new_role"))
    steps = steps.withColumn("own", F.substring("kept", F.col("step") + 1, F.lit(1)) != "I")
    new = steps.where(~F.col("own")).select("conv_id", "place", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    old = steps.where("own").join(texts.dropDuplicates(["_id", "_role", "_digest"]), same)
    return old.select("conv_id", "place", "step", F.col("new_role").alias("role"), "text").unionByName(new)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, joined by line feeds, read as a stream."""
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, digest = None, None
        for frame in frames:
            done = []
            for key, line in zip(frame["key"], frame["line"], strict=True):
                if digest is None or key != conversation:
                    if digest is not None:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = key, hashlib.sha256(line.encode("utf-8"))
                else:
                    digest.update(b"\n" + line.encode("utf-8"))
            yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
        if digest is not None:
            yield pd.DataFrame([(conversation, digest.hexdigest())], columns=["key", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    lines = repaired.select(F.col("conv_id").cast("string").alias("key"), "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("key").sortWithinPartitions("key", "place", "step").select("key", "line")
    return ordered.mapInPandas(hashed, "key string, repaired_sha256 string").withColumn("conv_id", F.col("key").cast(kind)).drop("key")


def conversation_report(plan: DataFrame, repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, one row each.

    gaps counts the missing turn numbers between the least and greatest; blank, duplicate and
    truncated count rows by their first fault; illegal counts neighbours whose roles may not
    follow each other; cost and audit are the edits' total and letters. ``repaired_sha256`` is
    that of an empty text if nothing is left.
    """
    many = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "edits"))), lambda row: row["edits"]), "")
    found = plan.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), many("blank"), many("duplicate"), many("truncated"),
        F.count_if(~F.col("legal")).alias("illegal"), F.sum("cost").alias("cost"), letters.alias("audit"))
    digests = repaired_digests(repaired).withColumnRenamed("conv_id", "_id")
    return found.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id").fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
