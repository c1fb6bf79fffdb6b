"""Repair the structure of conversations with as few changes as possible.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Faulty conversations are mended by keeping, deleting
and inserting turns and by changing roles, at the least total cost.

What a repair costs depends only on the roles and faults of the turns, one
letter each: the conversation's signature.  Signatures with equal endings share
the rest of their repair, so they are read from the end, as an automaton whose
nodes are the distinct endings of all conversations.  Each node knows, for each
state of the grammar, the least cost from there to the end and the first edits
on the way.  The conversations are sorted by reversed signature and split into
ranges; a task keeps the nodes of one ending at a time and computes each node
once.  Only nodes on the border of two ranges are computed by both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.scratch import stored
from dockyard.llm.streams import TURN_ORDER, batches_of, rows_of, with_turn_order
from dockyard.session import ship_package

WHITE_SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

#: The grammar: from each state, the roles that may follow and the state each leads to.
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
START, ENDS = 0, (0, 3)
#: The one role that can be written from each state, and where it leads.
WRITTEN = tuple(next((role, to) for role, to in state.items() if role in ROLES) for state in FOLLOWING)

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Letter of a turn that has to go; others have the initial of their role, in capitals if truncated.
DOOMED, OTHER_ROLE = "x", "o"

SIGNATURE = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, ending string"
PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


@dataclass(frozen=True)
class Node:
    """One ending: for each state of the grammar the least cost to the end, the edits up to the next
    turn with the state they lead to, and the rank of the whole audit among those of the four states."""

    cost: tuple
    edits: tuple
    rank: tuple


def _node(choices: list[tuple | None]) -> Node:
    """A node from the best choice of each state without insertions: (cost, edits, rank behind them, next state)."""
    best = []
    for state in range(len(FOLLOWING)):
        options, at = [], state
        # More than two insertions in a row lead back to a state seen before.
        for inserted in range(3):
            if choices[at] is not None:
                cost, edits, rank, to = choices[at]
                options.append((cost + inserted * INSERT_COST, "I" * inserted + edits, rank, to))
            at = WRITTEN[at][1]
        best.append(min(options))
    order = sorted({option[1:3] for option in best})
    return Node(tuple(option[0] for option in best), tuple((option[1], option[3]) for option in best),
                tuple(order.index(option[1:3]) for option in best))


END = _node([(0, "", 0, state) if state in ENDS else None for state in range(len(FOLLOWING))])


def before(letter: str, rest: Node) -> Node:
    """The node of an ending that starts with `letter` and goes on with `rest`."""
    choices = []
    for state, following in enumerate(FOLLOWING):
        options = [(DELETE_COST + rest.cost[state], "D", rest.rank[state], state)]
        if letter != DOOMED:
            extra = TRUNCATED_COST if letter.isupper() else 0
            kept, (_, written) = following.get(letter.lower()), WRITTEN[state]
            if kept is not None:
                options.append((extra + rest.cost[kept], "K", rest.rank[kept], kept))
            options.append((REROLE_COST + extra + rest.cost[written], "R", rest.rank[written], written))
        choices.append(min(options))
    return _node(choices)


def cheapest_repairs(endings: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and audit for each reversed signature; of equally cheap audits, the first in ASCII order.

    Sorted endings share their nodes with the one before.
    """
    nodes, last, repair = [END], None, (0, "")
    for ending in endings:
        if ending != last:
            shared = _shared(last or "", ending)
            del nodes[shared + 1 :]
            for letter in ending[shared:]:
                nodes.append(before(letter, nodes[-1]))
            audit, state = [], START
            for node in reversed(nodes):
                edits, state = node.edits[state]
                audit.append(edits)
            last, repair = ending, (nodes[-1].cost[START], "".join(audit))
        yield repair


def _shared(one: str, other: str) -> int:
    """How many letters two texts share from the start."""
    return next((at for at, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and signature of each conversation, from its turns in order."""

    def read() -> Iterator[tuple]:
        for conv_id, turns in groupby(rows_of(batches), itemgetter(0)):
            counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            letters, numbers, least, last, illegal, before_it = [], 0, None, None, 0, None
            for _, turn, initial, fault in turns:
                if initial is None:
                    continue
                if turn is not None:
                    least = turn if least is None else least
                    numbers += turn != last
                    last = turn
                if before_it is not None and before_it + initial not in ("su", "ua", "au"):
                    illegal += 1
                before_it = initial
                if fault:
                    counts[fault] += 1
                role = initial if initial in ("s", "u", "a") else OTHER_ROLE
                letters.append(DOOMED if fault in ("blank", "duplicate") else role.upper() if fault else role)
            gaps = 0 if last is None else last - least + 1 - numbers
            yield conv_id, gaps, *counts.values(), illegal, "".join(reversed(letters))

    return batches_of(read(), SIGNATURE)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # The rows are read twice in step: once for their endings, once for the other columns.
    waiting: list[tuple] = []

    def endings() -> Iterator[str]:
        for *facts, ending in rows_of(batches):
            waiting.append(facts)
            yield ending

    return batches_of(((*waiting.pop(), *repair) for repair in cheapest_repairs(endings())), PLAN)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in `turns` (conv_id, turn, role, text; others are ignored).

    One row per conversation: gaps in its turn numbers; blank, repeated and
    truncated turns, each counted for its first fault; neighbours whose roles
    may not follow each other; the cost of the repair; and its audit, a letter
    per edit (Keep, Rerole, Delete, Insert).  Conversations listed in
    `conversations` (conv_id) are reported even without turns.  Turns without
    conv_id are left out; null roles and texts are empty; turns without number
    come first, and turns with equal numbers in order of role and text.
    """
    ship_package(turns.sparkSession)
    ended = F.rtrim("text", F.lit(WHITE_SPACE))
    first = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")) == 1
    facts = with_turn_order(turns).select(
        "conv_id", *TURN_ORDER, F.substring("role", 1, 1).alias("initial"),
        F.when(ended == "", "blank").when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    facts = facts.withColumn("fault", F.when(F.col("fault").eqNullSafe("blank") | first, F.col("fault")).otherwise("duplicate"))
    if conversations is not None:
        facts = facts.unionByName(conversations.filter("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    # Of equal turns, the one that is no repetition comes first.
    ordered = facts.repartition("conv_id").sortWithinPartitions("conv_id", *TURN_ORDER, F.col("fault").eqNullSafe("duplicate"))
    signatures = stored(ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(_signatures, SIGNATURE), "signatures")
    ranges = signatures.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending", "conv_id")
    return stored(ranges.mapInArrow(_repairs, PLAN), "repairs")


def apply_repair(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns (role, text) of the repaired conversation."""
    state, turns = START, iter(turns)
    for edit in audit:
        role, text = next(turns) if edit != "I" else (None, "")
        if edit == "D":
            continue
        if edit == "K":
            state = FOLLOWING[state][role[:1]]
        else:
            written, state = WRITTEN[state]
            role = ROLES[written]
        yield role, text


def _with_plans(turns: DataFrame, plans: DataFrame, emit, columns: str) -> DataFrame:
    """Bring each conversation's plan and its turns, in order, to one task, and give them to `emit` as a stream."""
    ship_package(turns.sparkSession)
    texts = with_turn_order(turns).withColumn("is_turn", F.lit(True))
    both = texts.unionByName(plans.select("conv_id", F.struct(*plans.columns).alias("plan"), F.lit(False).alias("is_turn")), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *TURN_ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for _, rows in groupby(rows_of(batches), itemgetter(0)):
                plan = next(rows)[1]
                yield from emit(plan, apply_repair(plan["audit"], ((role, text) for _, _, role, text in rows)))

        return batches_of(read(), columns)

    return ordered.select("conv_id", "plan", "role", "text").mapInArrow(run, columns)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, numbered from 0; `plans` comes from `plan_repairs` on the same turns."""
    number = lambda plan, repaired: ((plan["conv_id"], at, *turn) for at, turn in enumerate(repaired))
    return _with_plans(turns, plans, number, "conv_id bigint, turn bigint, role string, text string")


def repair_reports(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The plans with a fingerprint of each repaired conversation: the SHA-256 of its lines `role:text`."""

    def fingerprint(plan: dict, repaired: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for at, (role, text) in enumerate(repaired):
            digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
        yield *plan.values(), digest.hexdigest()

    return _with_plans(turns, plans, fingerprint, f"{PLAN}, repaired_sha256 string")
