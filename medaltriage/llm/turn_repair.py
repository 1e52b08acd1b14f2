"""Conversations repaired with the cheapest edits.

A well-formed conversation has at most one system turn first and then pairs of a user and an
assistant turn.  Dynamic programming finds the cheapest way there, turn by turn.  Its costs,
one per state of the pattern, are stored only at every square root of n turns on the way back
from the end; walking forward, one block of costs at a time is worked out again, and the edits
are read off.  Conversations of more than ``BLOCK_TURNS`` turns are shared out over tasks in
blocks, which first tell what it costs to pass through them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.ranking import numbered_in_groups
from medaltriage.llm.staging import stage

BLOCK_TURNS = 10_000
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: States: nothing yet, after system, after user, after assistant.  Initials of roles: s, u, a, others.
ALLOWED = [{0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2}]
#: What an inserted or renamed turn becomes in each state, and the state after it.
MADE, AFTER = "uuau", [2, 2, 3, 2]
FAR = 1 << 40
#: What it costs to complete a conversation that ends in each state, by insertions.
END = (0, 4, 2, 0)
#: A turn is one byte: its role's initial, whether it must go, and whether it is truncated.
MUST_GO, CUT_OFF = 4, 8
GOOD_PAIRS = {(0, 1), (1, 2), (2, 1)}


def with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[AFTER[state]]) for state, cost in enumerate(costs)]
    return costs


@cache
def costs_before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost from each state to the end, before a turn, from the costs after it."""
    costs = [DELETE + cost for cost in after]
    if not turn & MUST_GO:
        own = TRUNCATED if turn & CUT_OFF else 0
        for state in range(4):
            kept = after[ALLOWED[state][turn & 3]] if turn & 3 in ALLOWED[state] else FAR
            costs[state] = min(costs[state], own + kept, own + RENAME + after[AFTER[state]])
    return tuple(min(FAR, cost) for cost in with_inserts(costs))


@cache
def level(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs less the least of them, and that: few different tuples occur, so steps are cached."""
    least = min(costs)
    return tuple(cost if cost == FAR else cost - least for cost in costs), least


@cache
def edits_at(turn: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first cheapest edits in ASCII order up to and with a turn, and the state they lead to.
    Each edit is its initial and the role it gives (- for none)."""
    costs, edits = costs_before(turn, after), ""
    own = TRUNCATED if turn & CUT_OFF else 0
    while True:
        if costs[state] == DELETE + after[state]:
            return edits + "D-", state
        if costs[state] == INSERT + costs[AFTER[state]]:
            edits, state = edits + "I" + MADE[state], AFTER[state]
        elif turn & 3 in ALLOWED[state] and costs[state] == own + after[ALLOWED[state][turn & 3]]:
            return edits + "K-", ALLOWED[state][turn & 3]
        else:
            return edits + "R" + MADE[state], AFTER[state]


def closing_edits(state: int) -> str:
    """Insertions that complete a conversation whose turns end in a state."""
    edits = ""
    while END[state]:
        edits, state = edits + "I" + MADE[state], AFTER[state]
    return edits


def passing_costs(turns: bytes) -> list[int]:
    """Cost of passing through the turns from each state (rows) to each state (columns)."""
    columns = []
    for end in range(4):
        after, total = tuple(0 if state == end else FAR for state in range(4)), 0
        for turn in reversed(turns):
            after, least = level(costs_before(turn, after))
            total += least
        columns.append([cost if cost == FAR else cost + total for cost in after])
    return [column[state] for state in range(4) for column in columns]


def repair(turns: bytes, state: int, end: tuple[int, ...]) -> tuple[list[str], int]:
    """Edits of each turn and the state after them, given the costs after the last turn."""
    size, after, stored = isqrt(len(turns)) + 1, level(end)[0], {}
    for at in range(len(turns), 0, -1):
        if at % size == 0 or at == len(turns):
            stored[at] = after
        after = level(costs_before(turns[at - 1], after))[0]
    found = []
    for start in range(0, len(turns), size):
        block = turns[start: start + size]
        costs = [stored[start + len(block)]]
        for turn in reversed(block[1:]):
            costs.append(level(costs_before(turn, costs[-1]))[0])
        for turn in block:
            edits, state = edits_at(turn, state, costs.pop())
            found.append(edits)
    return found, state


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Stored turns with their position from 1, the conversation's size, and their fault:
    blank, duplicate (role and text were said earlier), truncated (no closing mark) or null."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    placed = numbered_in_groups(rows, "conv_id", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")])
    same = [F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text")]
    firsts = placed.groupBy("conv_id", *same).agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("first"))
    said = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(said == "", "blank").when(F.col("first").isNull(), "duplicate").when(~said.isin(".", "!", "?"), "truncated"))
    return stage(placed.join(firsts, ["conv_id", "position"], "left").withColumn("fault", fault).drop("first"), "turns")


KINDS = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
         "array<array<long>>": pa.list_(pa.list_(pa.int64()))}


def _map(rows: DataFrame, fn: Callable[[dict], tuple], schema: str) -> DataFrame:
    """Applies ``fn`` to every row inside tasks."""
    fields = [part.split() for part in schema.split(", ")]
    kinds = pa.schema([(name, KINDS[kind]) for name, kind in fields])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, fn(row))) for row in batch.to_pylist()], schema=kinds)

    return rows.mapInArrow(over, schema)


def turn_edits(numbered: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """(conv_id, position, edits) of every turn, and (conv_id, illegal) with the number of
    neighbours per block whose roles can't follow each other.  See :func:`edits_at` for edits."""
    initial = F.substring("role", 1, 1)
    code = (F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
            + F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", CUT_OFF).otherwise(0))
    listed = F.array_sort(F.collect_list(F.struct("position", code.cast("long").alias("code"))))
    blocks = stage(numbered.groupBy("conv_id", F.floor((F.col("position") - 1) / block_turns).alias("block"),
                                    F.ceil(F.col("size") / block_turns).alias("blocks"))
                   .agg(F.transform(listed, lambda t: t.code).alias("turns")), "turn-blocks")
    long = blocks.filter("blocks > 1")

    # Backward over a conversation's blocks: the costs after each, and pairs across their borders.
    costs = _map(long, lambda r: (r["conv_id"], r["block"], passing_costs(bytes(r["turns"])), r["turns"][0], r["turns"][-1]),
                 "conv_id long, block long, costs array<long>, head long, tail long")
    chains = costs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs", "head", "tail"))).alias("chain"))

    def ends(row: dict) -> tuple:
        after, found, chain = END, [], row["chain"]
        for own, following in zip(reversed(chain), [None, *reversed(chain[1:])]):
            crossing = following is not None and (own["tail"] & 3, following["head"] & 3) not in GOOD_PAIRS
            found.append([own["block"], int(crossing), *after])
            after = tuple(min(FAR, *(own["costs"][4 * s + e] + after[e] for e in range(4))) for s in range(4))
        return row["conv_id"], found

    after = _map(chains, ends, "conv_id long, ends array<array<long>>").select("conv_id", F.explode("ends").alias("end")).select(
        "conv_id", F.col("end")[0].alias("block"), F.slice("end", 2, 5).alias("end"))

    # Forward: each block is repaired from every state it may be entered in, then one is chosen.
    def repaired(row: dict) -> tuple:
        turns, (crossing, *end) = bytes(row["turns"]), row["end"] or (0, *END)
        illegal = crossing + sum((a & 3, b & 3) not in GOOD_PAIRS for a, b in zip(turns, turns[1:]))
        exits, edits = [], []
        for state in range(4) if row["block"] else [0]:
            own, left = repair(turns, state, tuple(end))
            if row["block"] == row["blocks"] - 1:
                own[-1] += closing_edits(left)
            exits.append(left)
            edits += own
        return row["conv_id"], row["block"], illegal, len(turns), exits, edits

    done = stage(_map(blocks.join(after, ["conv_id", "block"], "left"), repaired,
                      "conv_id long, block long, illegal long, size long, exits array<long>, edits array<string>"), "turn-edits")
    exits = (done.join(long.select("conv_id").distinct(), "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("block", "exits"))).alias("chain")))

    def entries(row: dict) -> tuple:
        states = [0]
        for own in row["chain"]:
            states.append(own["exits"][states[-1]])
        return row["conv_id"], states[:-1]

    entered = _map(exits, entries, "conv_id long, states array<long>").select("conv_id", F.posexplode("states").alias("block", "state"))
    chosen = F.slice("edits", (F.coalesce("state", F.lit(0)) * F.col("size") + 1).cast("int"), F.col("size").cast("int"))
    moves = (done.join(entered, ["conv_id", "block"], "left").select("conv_id", "block", F.posexplode(chosen).alias("at", "edits"))
             .select("conv_id", (F.col("block") * block_turns + F.col("at") + 1).alias("position"), "edits"))
    return moves, done.select("conv_id", "illegal")


def repaired_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The turns of a table (conv_id, turn, role, text) after the cheapest repair.

    Returns conv_id, position (of the given turn that the row stands for or comes before), step
    (order within a position), edit (K kept, R renamed, I inserted), role and text; deleted turns
    are missing.  Turns are taken by ``turn``, nulls first, then by role and text.  Null roles and
    texts count as empty, and so does a text of white space; such turns go.  Of equal turns the
    first stays."""
    numbered = numbered_turns(turns)
    return _given(numbered, turn_edits(numbered, block_turns)[0]).filter("edit <> 'D'").select("conv_id", "position", "step", "edit", "role", "text")


def _given(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit with the role and text it leads to."""
    steps = F.regexp_extract_all("edits", F.lit("[DIKR][-ua]"), F.lit(0))
    made = F.when(F.col("move").endswith("u"), "user").when(F.col("move").endswith("a"), "assistant")
    return (numbered.join(edits, ["conv_id", "position"]).select("*", F.posexplode(steps).alias("step", "move"))
            .withColumns({"edit": F.substring("move", 1, 1), "role": F.coalesce(made, "role")})
            .withColumn("text", F.when(F.col("edit") == "I", "").otherwise(F.col("text"))))


def repair_report(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Faults, costs and the repaired text of each conversation of a table (conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers missing between the least and the greatest), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost, audit
    (the edits' initials) and a digest of the repaired turns as ``role:text`` lines.  See
    :func:`repaired_turns` for nulls, ties and repeated rows.  Only the digest needs a whole
    conversation in one row."""
    numbered = numbered_turns(turns)
    edits, illegal = turn_edits(numbered, block_turns)
    faults = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")))
    price = F.when(F.col("edit") == "D", DELETE).otherwise(
        F.when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", RENAME).otherwise(0)
        + F.when((F.col("edit") != "I") & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0))
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text")).alias("line")
    told = _given(numbered, edits).groupBy("conv_id").agg(
        F.sum(price).alias("cost"), F.array_sort(F.collect_list(F.struct("position", "step", "edit", line))).alias("told"))
    lines = F.array_join(F.array_compact(F.transform("told", lambda t: t.line)), "\n")
    return (faults.join(illegal.groupBy("conv_id").agg(F.sum("illegal").alias("illegal")), "conv_id").join(told, "conv_id")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                    F.array_join(F.transform("told", lambda t: t.edit), "").alias("audit"), F.sha2(lines, 256).alias("repaired_sha256")))
