"""Chat transcripts: who speaks in which line, by a hidden Markov model.

Transcripts mark speakers in many ways, or not at all.  The hidden state of a
line is the role that speaks and whether a turn begins; what is seen is the kind
of speaker marker, if any, and whether the line is blank.  The most likely path
(Viterbi) settles unknown names, missing markers and quoted ones, since roles
tend to take turns.

Long transcripts are decoded in blocks of lines that tasks handle separately.
The best score from every state before a block to every state at its end is a
small matrix; chaining the matrices of a transcript gives the states at block
edges that the best whole path goes through, and each block is then decoded
between its edges.  The result is as likely as that of one pass over all lines.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blogmart.llm.tables import stored

BLOCK_LINES = 1024
ROLES = ("system", "user", "assistant")
#: Names that speakers of each role go by.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "prompt", "customer", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "model", "agent"),
}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
_KNOWN = re.compile(r"\s*(?:#+ *|\*\*|<\|?|\[)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True))
                    + r")(?:(?:\*\*|\|?>|\]) *:?|(?:\*\*)? *:|(?=\s*$))\s*", re.IGNORECASE)
_UNKNOWN = re.compile(r"\s*(?:[A-Z][\w.-]{0,30}(?: [A-Z][\w.-]{0,30})?:|[-–—>])\s+")
_HEADING = re.compile(r"\s*(?:#+|\*\*|<|\[|\w+ *:)")

#: What a line shows: a marker of each role, a marker of an unknown speaker, text, nothing.
SEEN = (*ROLES, "unknown", "text", "blank")
#: Chance of the role of the next turn, by the role of this one.
NEXT = np.array([[0.02, 0.90, 0.08], [0.02, 0.05, 0.93], [0.02, 0.93, 0.05]])
FIRST = np.array([0.2, 0.7, 0.1])
STAY = 0.6
#: States 0 to 2 begin a turn of a role, states 3 to 5 go on with it.
_STATES = 2 * len(ROLES)


def _model() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begin = np.full((3, len(SEEN)), 0.002)
    begin[np.arange(3), np.arange(3)] = 0.80
    begin[:, 3:] = 0.10, 0.01, 0.08
    go_on = np.tile([0.001, 0.001, 0.001, 0.007, 0.97, 0.02], (3, 1))
    moves = np.hstack([np.tile((1 - STAY) * NEXT, (2, 1)), np.tile(STAY * np.eye(3), (2, 1))])
    with np.errstate(divide="ignore"):
        return (np.log(np.concatenate([FIRST, np.zeros(3)])), np.log(moves),
                np.log(np.vstack([begin, go_on])))


_START, _MOVES, _EMITS = _model()


def read_marker(line: str) -> tuple[int, str]:
    """What a line shows, as an index of ``SEEN``, and its text without the marker."""
    if not line.strip():
        return SEEN.index("blank"), ""
    known = _KNOWN.match(line)
    if known and (_HEADING.match(line) or known.end() == len(line)):
        return ROLES.index(_ROLE_OF[known[1].lower()]), line[known.end():]
    unknown = _UNKNOWN.match(line)
    return (SEEN.index("unknown"), line[unknown.end():]) if unknown else (SEEN.index("text"), line)


def transfer(seen: np.ndarray) -> np.ndarray:
    """The best log score from each state before the lines to each state at their end."""
    best = np.where(np.eye(_STATES, dtype=bool), 0.0, -np.inf)
    for what in seen:
        best = (best[:, :, None] + _MOVES).max(1) + _EMITS[:, what]
    return best


def decode(seen: np.ndarray, before: int | None, after: int | None) -> np.ndarray:
    """The most likely states of lines, between known states at both edges if given."""
    score = (_START if before is None else _MOVES[before]) + _EMITS[:, seen[0]]
    back = np.zeros((len(seen), _STATES), np.int64)
    for i, what in enumerate(seen[1:], 1):
        reach = score[:, None] + _MOVES
        back[i] = reach.argmax(0)
        score = reach.max(0) + _EMITS[:, what]
    path = np.empty(len(seen), np.int64)
    path[-1] = score.argmax() if after is None else after
    for i in range(len(seen) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def _edge_states(blocks: pd.DataFrame) -> pd.DataFrame:
    """States at the edges of a transcript's blocks on its best path."""
    blocks = blocks.sort_values("block")
    first, *rest = blocks["matrix"]
    scores, back = np.asarray(first)[:_STATES], []
    for matrix in rest:
        reach = scores[:, None] + np.asarray(matrix).reshape(_STATES, _STATES)
        back.append(reach.argmax(0))
        scores = reach.max(0)
    after = [int(scores.argmax())]
    for step in reversed(back):
        after.append(int(step[after[-1]]))
    after.reverse()
    return pd.DataFrame({"conv_id": blocks["conv_id"], "block": blocks["block"],
                         "before": pd.array([None, *after[:-1]], "Int32"), "after": pd.array(after, "Int32")})


def _matrices():
    @F.arrow_udf("array<double>")
    def matrices(blocks: pa.Array, numbers: pa.Array) -> pa.Array:
        found = []
        for lines, number in zip(blocks.to_pylist(), numbers.to_pylist()):
            seen = np.array([read_marker(line["text"] or "")[0] for line in lines])
            if number == 0:
                start = _START + _EMITS[:, seen[0]]
                whole = (start[:, None] + transfer(seen[1:])).max(0)
                found.append(whole)
            else:
                found.append(transfer(seen).ravel())
        return pa.array(found, pa.list_(pa.float64()))
    return matrices


def _turns():
    @F.arrow_udf("array<struct<line: bigint, role: string, text: string>>")
    def turns(blocks: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        """Parts of turns; a part that goes on from the block before has no line."""
        found = []
        for lines, low, high in zip(blocks.to_pylist(), before.to_pylist(), after.to_pylist()):
            read = [read_marker(line["text"] or "") for line in lines]
            parts: list[dict] = []
            for line, (_, rest), state in zip(lines, read, decode(np.array([r[0] for r in read]), low, high)):
                begins = state < len(ROLES)
                if begins or not parts:
                    parts.append({"line": line["line"] if begins else None, "role": ROLES[state % len(ROLES)],
                                  "text": [rest if begins else line["text"] or ""]})
                else:
                    parts[-1]["text"].append(line["text"] or "")
            found.append([part | {"text": "\n".join(part["text"])} for part in parts])
        return pa.array(found, pa.list_(pa.struct([("line", pa.int64()), ("role", pa.string()), ("text", pa.string())])))
    return turns


def numbered(rows: DataFrame, block: Column, order: list[str], name: str) -> DataFrame:
    """Rows numbered from 0 within their ``conv_id``, in the order of ``block`` and then of ``order``.

    Rows are sorted within blocks alone; the sizes of the blocks before give the rest.
    """
    rows = rows.withColumn("_block", block)
    ahead = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "_block").agg(F.count("*").alias("size"))
    before = sizes.select(F.col("conv_id").alias("_of"), F.col("_block").alias("_at"), F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "_block").orderBy(*order)) - 1
    return rows.withColumn("_within", within) \
        .join(before, F.col("conv_id").eqNullSafe(F.col("_of")) & F.col("_block").eqNullSafe(F.col("_at"))) \
        .withColumn(name, F.col("_before") + F.col("_within")).drop("_block", "_within", "_of", "_at", "_before")


def parse_transcripts(lines: DataFrame) -> DataFrame:
    """The turns of transcripts: ``conv_id``, ``turn`` from 0, ``role``, ``text``, ``rendered``.

    ``lines`` has ``conv_id``, ``line`` (numbered from 0) and ``text``.  A null text is a
    blank line; exact repeats of a line count once; lines with a null number are ignored;
    lines with a null ``conv_id`` form one transcript.  Speaker markers are cut off and
    ``rendered`` puts one form in their place.  Extra columns are ignored.
    """
    blocks = stored(
        lines.where("line is not null").select("conv_id", "line", F.col("text").cast("string").alias("text")).distinct()
        .groupBy("conv_id", F.floor(F.col("line") / BLOCK_LINES).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("line", "text"))).alias("lines")), "transcript-blocks")
    long = blocks.groupBy("conv_id").agg(F.max("block").alias("last")).where("last > 0").select(F.col("conv_id").alias("of"))
    edges = blocks.join(long, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi") \
        .select("conv_id", "block", _matrices()("lines", "block").alias("matrix")) \
        .groupBy("conv_id").applyInPandas(_edge_states, "conv_id bigint, block bigint, before int, after int") \
        .select(F.col("conv_id").alias("of"), F.col("block").alias("at"), "before", "after")
    parts = stored(blocks.join(edges, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left")
                   .select("conv_id", "block", F.posexplode(_turns()("lines", "before", "after")).alias("place", "part"))
                   .select("conv_id", "block", "place", "part.*"), "transcript-turns")
    begun = parts.groupBy("conv_id", "block").agg(F.max("line").alias("latest"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = begun.withColumn("carried", F.last("latest", ignorenulls=True).over(earlier)) \
        .select(F.col("conv_id").alias("of"), F.col("block").alias("at"), "carried").where("at > 0")
    whole = parts.join(carried, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left") \
        .groupBy("conv_id", F.coalesce("line", "carried").alias("line")) \
        .agg(F.first("role").alias("role"), F.array_sort(F.collect_list(F.struct("block", "place", "text"))).alias("texts"))
    text = F.regexp_replace(F.array_join(F.transform("texts", lambda part: part["text"]), "\n"), r"^\s+|\s+$", "")
    return numbered(whole, F.floor(F.col("line") / BLOCK_LINES), ["line"], "turn").select("conv_id", "turn", "role", text.alias("text")) \
        .withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n")))
