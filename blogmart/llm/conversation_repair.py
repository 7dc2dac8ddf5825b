"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  Rows that are blank or repeat an earlier one must go; others may be
kept, given another role or deleted, and empty turns may be inserted.  Branch and
bound finds the cheapest edits: a depth-first search over (row, expected role) with
an explicit stack.  It drops a partial repair if its cost and the least cost of the
rest exceed the best repair so far, or if a better one reached the same point.
When the stack is empty the repair is proved cheapest.

The search sees a conversation as one letter per row, so texts never pass through
it.  Rows are sorted by conversation over all tasks and cut into blocks, so a
conversation of any length spreads over many.  For one with several blocks, the least
costs across each block chain backwards to what the rest costs after every block, and
the blocks are then searched on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from blogmart.llm.tables import stored

BLOCK_ROWS = 1024
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: After each role, the one that an inserted or changed turn takes: nothing yet, system, user, assistant.
STATES = " sua"
_NEXT = {" ": "u", "s": "u", "u": "a", "a": "u"}
_COMPLETE = " a"
_NEVER = 1 << 40
#: A row as one letter: its role's initial if it may stay, in upper case if it is truncated;
#: another role shows as o or O, a row that must go as x.
_GONE = "x"


def _edits(letter: str | None, state: str) -> Iterator[tuple[str, int, str]]:
    """What can be done before or to a row after ``state``: edit, cost and the state that follows."""
    turn = _NEXT[state]
    if letter is not None:
        yield DELETE, DELETE_COST, state
    yield INSERT, INSERT_COST, turn
    if letter is not None and letter != _GONE:
        extra = TRUNCATED_COST * letter.isupper()
        if letter.lower() == turn or letter.lower() == "s" and state == " ":
            yield KEEP, extra, letter.lower()
        yield REROLE, REROLE_COST + extra, turn


def least_costs(letters: str, after: tuple[int, ...]) -> list[dict[str, int]]:
    """For every row and state the least cost from there on, if the rest costs ``after`` by state."""
    bounds = [dict(zip(STATES, after))]
    for letter in reversed(letters):
        rest = bounds[-1]
        here = {state: min((cost + rest[to] for edit, cost, to in _edits(letter, state) if edit != INSERT))
                for state in STATES}
        for _ in STATES:
            here = {state: min(cost, INSERT_COST + here[_NEXT[state]]) for state, cost in here.items()}
        bounds.append(here)
    return bounds[::-1]


#: What a conversation costs after its last row, by state: missing turns are inserted.
AT_END = tuple(0 if state in _COMPLETE else INSERT_COST * (2 if state == "s" else 1) for state in STATES)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(letters: str, state: str = " ", after: tuple[int, ...] = AT_END, last: bool = True) -> tuple[int, str, str]:
    """Cost, edits and final state of the cheapest repair; among equal ones, the first by its edits.

    ``after`` tells what the rest of the conversation costs.  Before its ``last`` block nothing is
    inserted behind the last row, since the next block does that.
    """
    bounds = least_costs(letters, after)
    best_cost, best_edits, best_state = _NEVER, "", state
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, state, 0, "")]
    while stack:
        row, state, cost, edits = stack.pop()
        least = cost + bounds[row][state]
        if least > best_cost or least == best_cost and edits > best_edits[:len(edits)]:
            continue
        if (row, state) in reached and reached[row, state] <= (cost, edits):
            continue
        reached[row, state] = cost, edits
        if row == len(letters) and (not last or state in _COMPLETE):
            if (least, edits) < (best_cost, best_edits):
                best_cost, best_edits, best_state = least, edits, state
            continue
        next_steps = [(cost + more + bounds[row + (edit != INSERT)][to], edit, cost + more, to)
                      for edit, more, to in _edits(letters[row] if row < len(letters) else None, state)]
        stack += [(row + (edit != INSERT), to, spent, edits + edit)
                  for _, edit, spent, to in sorted(next_steps, reverse=True)]
    return best_cost - dict(zip(STATES, after))[best_state] * (not last), best_edits, best_state


def sorted_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``position`` in the order of all conversations, and their fault.

    Turns are sorted by ``turn`` (nulls first), then role and text.  A fault is ``blank`` (no text
    but white space), ``duplicate`` (role and text occurred earlier in the conversation),
    ``truncated`` (no full stop, exclamation or question mark at the end) or null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = ["conv_id", "turn", "role", "digest", "spread"]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")) \
        .select("*", F.md5("text").alias("digest"), F.rand(7).alias("spread"))
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("spread")
                  .select("*", F.monotonically_increasing_id().alias("position")), "sorted-turns")
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("position").alias("position")) \
        .select("position", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(*".!?"), "truncated")
    return rows.select("position", "conv_id", "turn", "role", end.alias("end"), "text").join(first, "position", "left") \
        .select("position", "conv_id", "turn", "role", "text", fault.alias("fault"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of each conversation: the position of its first row (``piece``), one letter for every
    row, how many neighbours are in an order that no sound conversation has, and what surrounds it."""
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), _GONE) \
        .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    rows = F.array_sort(F.collect_list(F.struct("position", letter.alias("letter"), initial.alias("initial"))))
    order = Window.partitionBy("conv_id").orderBy("piece")
    before = F.coalesce(F.lag(F.right("initials", F.lit(1))).over(order), F.lit(""))
    illegal = F.length("joined") - 1 - F.regexp_count("joined", F.lit("(?=su|ua|au)"))
    return turns.groupBy("conv_id", F.floor(F.col("position") / BLOCK_ROWS).alias("block")) \
        .agg(F.min("position").alias("piece"), rows.alias("rows")) \
        .select("conv_id", "piece", F.array_join("rows.letter", "").alias("letters"),
                F.array_join("rows.initial", "").alias("initials")) \
        .select("conv_id", "piece", "letters", F.concat(before, "initials").alias("joined"),
                (before == "").alias("begins"), F.lead("piece").over(order).isNull().alias("last")) \
        .select("conv_id", "piece", "letters", illegal.cast("bigint").alias("illegal"), "begins", "last")


@F.arrow_udf(ArrayType(ArrayType(LongType())))
def _block_costs(letters: pa.Array) -> pa.Array:
    """Least costs across a block, by the states before and after it."""
    ends = [tuple(0 if i == end else _NEVER for i in range(len(STATES))) for end in range(len(STATES))]
    found = [[least_costs(block, end)[0] for end in ends] for block in letters.to_pylist()]
    return pa.array([[[costs[state] for costs in block] for state in STATES] for block in found],
                    pa.list_(pa.list_(pa.int64())))


def _rest_costs(blocks: pd.DataFrame) -> pd.DataFrame:
    """What a conversation costs after each of its blocks, by state."""
    blocks = blocks.sort_values("piece", ascending=False)
    rest, found = np.array(AT_END), []
    for costs in blocks["costs"]:
        found.append(rest.tolist())
        rest = (np.stack(list(costs)) + rest).min(1)
    return pd.DataFrame({"piece": blocks["piece"], "after": found})


@F.arrow_udf(StringType())
def _exits(letters: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
    """The state after a block for each state before it."""
    return pa.array(["".join(cheapest_edits(block, state, tuple(rest), end)[2] for state in STATES)
                     for block, rest, end in zip(letters.to_pylist(), after.to_pylist(), last.to_pylist())], pa.string())


def _entries(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state before each block of a conversation."""
    blocks = blocks.sort_values("piece")
    states = [" "]
    for exits in blocks["exits"]:
        states.append(exits[STATES.index(states[-1])])
    return pd.DataFrame({"piece": blocks["piece"], "state": states[:-1]})


def roles_after(letters: str, edits: str, state: str) -> str:
    """The state after each edit."""
    states, row = "", 0
    for edit in edits:
        if edit != DELETE:
            state = letters[row].lower() if edit == KEEP else _NEXT[state]
        row += edit != INSERT
        states += state
    return states


@F.arrow_udf(StructType().add("cost", LongType()).add("edits", StringType()).add("states", StringType()))
def _search(letters: pa.Array, state: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
    found = []
    for block, start, rest, end in zip(letters.to_pylist(), state.to_pylist(), after.to_pylist(), last.to_pylist()):
        cost, edits, _ = cheapest_edits(block, start, tuple(rest), end)
        found.append({"cost": cost, "edits": edits, "states": roles_after(block, edits, start)})
    return pa.array(found, pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("states", pa.string())]))


def find_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits for ``sorted_turns``, block by block.

    ``piece`` is the position of a block's first row, ``edits`` has one letter for every edit (Keep,
    Rerole, Delete, Insert) and ``states`` the initial of the last role in the repair after it.
    ``illegal`` counts neighbours in an order that no sound conversation has.
    """
    blocks = stored(_blocks(turns), "conversation-blocks")
    long = blocks.where("not (begins and last)")
    after = long.select("conv_id", "piece", _block_costs("letters").alias("costs")) \
        .groupBy("conv_id").applyInPandas(_rest_costs, "piece bigint, after array<bigint>")
    long = stored(long.join(after, "piece"), "long-conversations")
    before = long.select("conv_id", "piece", _exits("letters", "after", "last").alias("exits")) \
        .groupBy("conv_id").applyInPandas(_entries, "piece bigint, state string")
    every = blocks.where("begins and last") \
        .select("*", F.lit(list(AT_END)).cast("array<bigint>").alias("after"), F.lit(" ").alias("state")) \
        .unionByName(long.join(before, "piece"))
    return stored(every.select("conv_id", "piece", "illegal", _search("letters", "state", "after", "last").alias("found"))
                  .select("conv_id", "piece", "illegal", "found.*"), "conversation-edits")


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``piece`` and ``place`` (their order), ``edit``, ``role``, ``text``."""
    steps = edits.select("conv_id", "piece", F.posexplode(F.split("edits", "")).alias("place", "edit"), "edits", "states") \
        .where(f"edit in ('{KEEP}', '{REROLE}', '{INSERT}')")
    done = F.left("edits", F.col("place"))
    row = F.length(F.translate(done, INSERT, ""))
    state = F.substring("states", F.col("place") + 1, F.lit(1))
    steps = steps.select("conv_id", "piece", "place", "edit", (F.col("piece") + row).alias("position"),
                         F.when(state == "u", "user").otherwise("assistant").alias("new_role"))
    inserted = steps.where(f"edit = '{INSERT}'") \
        .select("conv_id", "piece", "place", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return steps.where(f"edit != '{INSERT}'").join(turns.select("position", "role", "text"), "position") \
        .select("conv_id", "piece", "place", "edit",
                F.when(F.col("edit") == REROLE, F.col("new_role")).otherwise(F.col("role")).alias("role"), "text") \
        .union(inserted)


def repair(turns: DataFrame) -> DataFrame:
    """Conversations repaired at the least cost: ``conv_id``, ``turn`` from 0, ``role``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A null text is blank, a null role
    counts as unknown.  Turns without a ``conv_id`` form one conversation, and exact repeats of a row
    are duplicates.  Conversations of which nothing is left have no rows.  Extra columns are dropped.
    """
    rows = sorted_turns(turns)
    repaired = stored(apply_edits(rows, find_edits(rows)), "repaired-turns")
    sizes = repaired.groupBy("conv_id", "piece").agg(F.count("*").alias("size"))
    ahead = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("piece").orderBy("place")
    before = sizes.select("piece", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("before"))
    return repaired.withColumn("within", F.row_number().over(within) - 1).join(before, "piece") \
        .select("conv_id", (F.col("before") + F.col("within")).alias("turn"), "role", "text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation, whose turns come one after the other."""
    key, digest = None, None
    for batch in batches:
        found = []
        for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is not None and conv_id == key:
                digest.update(b"\n")
            else:
                if digest is not None:
                    found.append((key, digest.hexdigest()))
                key, digest = conv_id, hashlib.sha256()
            digest.update(line.encode())
        yield _digest_rows(found)
    if digest is not None:
        yield _digest_rows([(key, digest.hexdigest())])


def _digest_rows(found: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([key for key, _ in found], pa.int64()),
                                       pa.array([digest for _, digest in found], pa.string())], ["conv_id", "digest"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair costs.

    One row for each ``conv_id`` of ``conversations``, also if it has no turns: missing turn numbers
    (``gaps``), ``blank``, ``duplicate`` and ``truncated`` turns, neighbours in an ``illegal`` order,
    ``cost``, the edits' letters in order (``audit``) and the SHA-256 of the repaired
    conversation, written as lines ``role:text``.  See ``repair`` for odd rows.
    """
    rows = sorted_turns(turns)
    edits = find_edits(rows)

    def faults(kind: str) -> Column:
        return F.count_if(F.col("fault") == kind).alias(kind)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counted = rows.groupBy("conv_id", "turn").agg(*map(faults, ("blank", "duplicate", "truncated"))) \
        .groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *[
            F.sum(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")])
    audit = F.array_join(F.array_sort(F.collect_list(F.struct("piece", "edits")))["edits"], "")
    costs = edits.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    lines = apply_edits(rows, edits).select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "piece", "place")
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place").select("conv_id", "line") \
        .mapInArrow(_digests, "conv_id bigint, digest string")
    report = conversations.select("conv_id").distinct()
    for part in (counted, costs, digests):
        part = part.withColumnRenamed("conv_id", "of")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return report.select("conv_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in numbers],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
