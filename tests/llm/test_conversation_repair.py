"""Conversation repair against a plain search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

import pytest

from blogmart.llm import conversation_repair
from blogmart.llm.conversation_repair import cheapest_edits, repair, repair_report

WHITE = " \t\n\v\f\r"


def plain_repair(rows):
    """Cost and edits of the cheapest repair; always takes up the cheapest partial one.

    ``rows`` tells each turn's role, whether it must go and whether it is truncated.
    """
    follows = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, row, role = heapq.heappop(waiting)
        if row == len(rows) and role in ("", "assistant"):
            return cost, edits
        if (row, role) in done:
            continue
        done.add((row, role))
        heapq.heappush(waiting, (cost + 2, edits + "I", row, follows[role]))
        if row < len(rows):
            now, gone, short = rows[row]
            heapq.heappush(waiting, (cost + 3, edits + "D", row + 1, role))
            if not gone:
                heapq.heappush(waiting, (cost + 2 + short, edits + "R", row + 1, follows[role]))
                if now == follows[role] or (now, role) == ("system", ""):
                    heapq.heappush(waiting, (cost + short, edits + "K", row + 1, now))


def plain_report(turns):
    turns = sorted(((turn, role or "", text or "") for turn, role, text in turns), key=lambda t: (
        t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    cost, edits = plain_repair([(role, fault in ("blank", "duplicate"), fault == "truncated")
                                for (_, role, _), fault in zip(turns, faults)])
    lines, row, last = [], iter(turns), ""
    for edit in edits:
        _, role, text = (None, "", "") if edit == "I" else next(row)
        if edit in "RI":
            role = "assistant" if last == "user" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
            last = role
    numbers = {turn for turn, _, _ in turns if turn is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def test_search_equals_the_plain_one():
    draw = random.Random(5)
    role = {"s": "system", "u": "user", "a": "assistant", "o": "other", "x": "user"}
    for _ in range(400):
        letters = "".join(draw.choices("suaoxSUAO", k=draw.randrange(9)))
        rows = [(role[x.lower()], x == "x", x.isupper()) for x in letters]
        assert cheapest_edits(letters)[:2] == plain_repair(rows)


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "Because", " \t", "", None, "Well.  ", "Über Ä.", "So\nwhat?"]
    made = {i: [(draw.choice([None, *range(12)]), draw.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""]),
                 draw.choice(texts) if draw.random() < 0.5 else f"Line {j}.") for j in range(draw.randrange(1, 12))] for i in range(40)}
    made[99] = [(turn, "user" if turn % 2 == draw.randrange(9) % 2 else "assistant", f"Long {turn}.") for turn in range(300)]
    made[None] = [(0, "user", "Who am I?")]
    return made


@pytest.mark.parametrize("block", [4, 1024])
def test_reports_equal_plain_ones_in_any_blocks(spark, monkeypatch, conversations, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block)
    turns = spark.createDataFrame([(i, *turn, "x") for i, rows in conversations.items() for turn in rows],
                                  "conv_id bigint, turn bigint, role string, text string, cost string")
    extra = spark.createDataFrame([(1000,)], "conv_id bigint")
    report = repair_report(turns, turns.select("conv_id").union(extra)).collect()
    expected = {i: plain_report(rows)[0] for i, rows in conversations.items()}
    expected[1000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert {row[0]: tuple(row[1:]) for row in report} == expected
    repaired = {}
    for row in repair(turns).orderBy("conv_id", "turn").collect():
        assert row.turn == len(repaired.setdefault(row.conv_id, []))
        repaired[row.conv_id].append(f"{row.role}:{row.text}")
    assert repaired == {i: lines for i, rows in conversations.items() if (lines := plain_report(rows)[1])}
    for lines in repaired.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))


def test_no_turns_at_all(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair(empty).count() == 0 and repair_report(empty, empty).count() == 0
