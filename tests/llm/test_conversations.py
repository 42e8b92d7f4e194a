"""Repair of conversations against a search over all edits. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from ledgerline.llm import conversations

ROWS = "conv_id long, turn long, role string, text string, place string, fault string"
BLANK = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """Faults, cost, edits and lines of a conversation, by trying edits from the cheapest on."""
    faults, seen = [], set()
    for role, text in rows:
        left = text.strip(BLANK)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, settled = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, edits, lines
        if (at, roles[-1:]) in settled:
            continue
        settled.add((at, roles[-1:]))
        steps = [(5, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            steps.append((2, "D", at + 1, None, ""))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                steps += [(more, "K", at + 1, role, text)] + [(more + 1, "R", at + 1, r, text) for r in ("user", "assistant")]
        for price, edit, then, role, text in steps:
            initials = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", initials):
                heapq.heappush(queue, (cost + price, edits + edit, then, initials, lines if role is None else (*lines, f"{role}:{text}")))


@pytest.fixture(scope="module")
def damaged():
    pick = random.Random(3)
    made = {}
    for key in range(120):
        made[key] = [(turn, pick.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), pick.choice(["Yes.", "No!", "Why", "", " \n", f"Text {turn}.", f"Cut {turn}"])) for turn in range(pick.randint(1, 9))]
    made[500] = [(turn, "user" if turn % 3 else "assistant", f"Line {turn}." if turn % 7 else "open") for turn in range(3000)]
    return made


def test_repairs_are_the_cheapest(spark, damaged):
    """Also for a conversation that spans many Arrow batches."""
    rows = spark.createDataFrame([(k, *row, "x", "y") for k, turns in damaged.items() for row in turns], ROWS).repartition(7)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        plan = conversations.plan_edits(conversations.find_faults(rows))
        report = {r.conv_id: r for r in conversations.conversation_report(plan, conversations.apply_edits(plan, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    assert report.keys() == damaged.keys()
    for key, turns in damaged.items():
        faults, cost, edits, lines = cheapest([row[1:] for row in turns])
        got = report[key]
        assert (got.blank, got.duplicate, got.truncated, got.cost, got.audit) == (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, edits)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repaired_rows_keep_their_texts(spark):
    """Null ids, turns, roles and texts, a repeated row, and gaps in the turns."""
    rows = [(None, 2, "user", "Hello?"), (None, 9, "assistant", "Yes."), (None, 9, "assistant", "Yes."), (1, None, "system", "Be kind."), (1, 0, "user", "Hi."), (2, None, None, None)]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], ROWS)
    plan = conversations.plan_edits(conversations.find_faults(frame))
    repaired = conversations.apply_edits(plan, frame)
    lines = sorted((r.conv_id or 0, r.place, r.step, r.role, r.text) for r in repaired.collect())
    # Renaming the rows of the second conversation is cheaper than inserting an answer.
    assert lines == [(0, 1, 0, "user", "Hello?"), (0, 2, 0, "assistant", "Yes."), (1, 1, 0, "user", "Be kind."), (1, 2, 0, "assistant", "Hi.")]
    report = {r.conv_id: r for r in conversations.conversation_report(plan, repaired).collect()}
    assert (report[None].gaps, report[None].duplicate, report[None].audit) == (6, 1, "KKD")
    assert (report[1].gaps, report[1].audit, report[1].cost, report[1].illegal) == (0, "RR", 2, 0)
    assert (report[2].gaps, report[2].blank, report[2].audit, report[2].repaired_sha256) == (0, 1, "D", hashlib.sha256().hexdigest())


def test_no_conversations(spark):
    rows = spark.createDataFrame([], ROWS)
    plan = conversations.plan_edits(conversations.find_faults(rows))
    assert conversations.conversation_report(plan, conversations.apply_edits(plan, rows)).count() == 0
