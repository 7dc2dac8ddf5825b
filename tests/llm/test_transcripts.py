"""The transcript parser on short chats that are made up for these tests."""

import random

from blogmart.llm import transcripts


def test_roles_and_texts(spark):
    lines = ["User: hi", "there", "Assistant: hello", "", "unmarked reply", "Bot: bye"]
    rows = [(1, i, text) for i, text in enumerate(lines)] + [(1, 1, "there"), (2, 0, None), (None, 0, "Mira: who?")]
    found = transcripts.parse_transcripts(spark.createDataFrame(rows, "conv_id bigint, line bigint, text string"))
    turns = {(r["conv_id"], r["turn"]): (r["role"], r["text"]) for r in found.collect()}
    assert [turns[1, i] for i in range(4)] == [
        ("user", "hi\nthere"), ("assistant", "hello"), ("user", "unmarked reply"), ("assistant", "bye")]
    assert turns[None, 0] == ("user", "who?") and turns[2, 0][1] == ""


def plain_viterbi(seen):
    """The likeliest states of all lines, kept as whole paths."""
    start, moves, emits = transcripts._START, transcripts._MOVES, transcripts._EMITS
    best = [(start[s] + emits[s, seen[0]], [s]) for s in range(6)]
    for what in seen[1:]:
        best = [max(((score + moves[path[-1], s] + emits[s, what], path) for score, path in best), key=lambda x: x[0]) for s in range(6)]
        best = [(score, [*path, s]) for s, (score, path) in enumerate(best)]
    return max(best, key=lambda x: x[0])[1]


def test_long_transcripts_equal_one_plain_pass(spark, monkeypatch):
    monkeypatch.setattr(transcripts, "BLOCK_LINES", 16)
    draw = random.Random(8)
    # Made-up chats: known and unknown speakers, and lines without a marker.
    # No line is blank, since what follows a blank line can be read in two equally likely ways.
    kinds = ["User: question {}", "Assistant: answer {}", "Mira: note {}", "more text {}", "System: rule {}"]
    chats = {i: [draw.choices(kinds, [4, 4, 2, 6, 0.2])[0].format(n) for n in range(draw.choice([1, 15, 16, 17, 300]))] for i in range(8)}
    chats[None] = ["User: hello", "Assistant: hi"]
    rows = [(i, n, text, "x") for i, lines in chats.items() for n, text in enumerate(lines)]
    found = {}
    table = spark.createDataFrame(rows, "conv_id bigint, line bigint, text string, role string")
    for row in transcripts.parse_transcripts(table).orderBy("conv_id", "turn").collect():
        assert row.turn == len(found.setdefault(row.conv_id, []))
        found[row.conv_id].append((row.role, row.text))
    for i, lines in chats.items():
        read, turns = [transcripts.read_marker(line) for line in lines], []
        for line, (_, rest), state in zip(lines, read, plain_viterbi([kind for kind, _ in read])):
            if state < 3 or not turns:
                turns.append((transcripts.ROLES[state % 3], [rest if state < 3 else line]))
            else:
                turns[-1][1].append(line)
        assert found[i] == [(role, "\n".join(text).strip()) for role, text in turns]
    assert transcripts.parse_transcripts(table.limit(0)).count() == 0
