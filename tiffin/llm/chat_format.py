"""Chat transcripts repaired at the least cost and written in one format.

A legal chat may open with a system turn and then alternates between user and assistant,
user first. Dynamic programming over that automaton finds the cheapest repair of a
conversation: turns are merged with the one before, relabelled, or preceded by empty turns.

The cost of a stretch of turns from every state to every other is a small table, and tables
of neighbouring stretches combine into one. A very long conversation is therefore cut into
stretches that are costed and repaired on their own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tiffin.session import materialize

ROLES = ("system", "user", "assistant")
#: Other names of the roles.
ALIASES = {"developer": "system", "human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant",
           "model": "assistant", "ai": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)
#: For each state (the role of the last turn), the roles that may follow.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME = 2, 3, 4, 1
#: Most turns of a stretch, and most characters beyond which a stretch ends.
STRETCH_TURNS, STRETCH_CHARACTERS = 1024, 1 << 22

_STRETCH = "stretch bigint, conv_ids array<bigint>, turns array<bigint>, roles array<string>, texts array<string>"
REPAIRED = "conv_id bigint, turn bigint, place bigint, role string, change string, rendered string"


class Step(NamedTuple):
    """One way to take a turn: its cost, the state after it, and what is done."""

    cost: int
    state: int
    inserted: tuple[int, ...]
    merged: bool
    relabelled: bool


def role_of(name: str | None) -> int | None:
    """The state a role's name stands for; None if it is null or unknown."""
    name = (name or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else None


def _steps(state: int, role: int | None) -> list[Step]:
    found = []
    for label in (SYSTEM, USER, ASSISTANT):
        price = (NAME if role is None else RELABEL) if label != role else 0
        if label == state:
            found.append(Step(price + MERGE, label, (), True, label != role))
        path, at = [], state
        while label not in LEGAL[at] and len(path) < 3:
            at = LEGAL[at][-1]
            path.append(at)
        if label in LEGAL[at]:
            found.append(Step(price + INSERT * len(path), label, tuple(path), False, label != role))
    return sorted(found)


#: Every way to take a turn of each role (None: unknown) from each state, cheapest first.
STEPS = {(state, role): _steps(state, role) for state in range(4) for role in (None, SYSTEM, USER, ASSISTANT)}


def stretch_costs(roles: list[int | None]) -> np.ndarray:
    """The least cost of taking all turns from each state (row) to each state (column)."""
    table = np.full((4, 4), np.inf)
    for begin in range(4):
        costs = {begin: 0}
        for role in roles:
            costs = _advance(costs, role)
        for state, cost in costs.items():
            table[begin, state] = cost
    return table


def _advance(costs: dict[int, int], role: int | None) -> dict[int, int]:
    after: dict[int, int] = {}
    for state, cost in costs.items():
        for step in STEPS[state, role]:
            if cost + step.cost < after.get(step.state, 1 << 60):
                after[step.state] = cost + step.cost
    return after


def repair(roles: list[int | None], begin: int = START, end: int | None = None) -> list[Step]:
    """The cheapest way to take all turns from ``begin`` to ``end`` (None: any state); ties are settled the same way always."""
    costs = [{begin: 0}]
    for role in roles:
        costs.append(_advance(costs[-1], role))
    state = end if end is not None else min(costs[-1], key=lambda s: (costs[-1][s], s))
    chosen = []
    for i in range(len(roles) - 1, -1, -1):
        _, step, before = min(
            (costs[i][before] + step.cost, step, before)
            for before in costs[i] for step in STEPS[before, roles[i]] if step.state == state)
        chosen.append(step)
        state = before
    return chosen[::-1]


def opened(role: int) -> str:
    return f"<|im_start|>{ROLES[role - 1]}\n"


CLOSED = "<|im_end|>\n"


def render(step: Step, text: str | None, first: bool, last: bool) -> str:
    """What a turn adds to the written chat; all pieces of a conversation in order make the whole."""
    text = (text or "").replace("<|im_", "<| im_")
    before = "" if first else CLOSED
    if step.merged:
        piece = "\n" + text
    else:
        piece = before + "".join(opened(role) + CLOSED for role in step.inserted) + opened(step.state) + text
    return piece + CLOSED if last else piece


def _stretches(conversations: DataFrame) -> DataFrame:
    """All turns in order, cut into rows of neighbouring turns."""

    def cut(batches):
        from pyspark import TaskContext

        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), *(pa.array([list(column)], pa.list_(kind)) for column, kind in zip(
                    zip(*held), (pa.int64(), pa.int64(), pa.string(), pa.string())))],
                names=["stretch", "conv_ids", "turns", "roles", "texts"])

        for batch in batches:
            for turn in zip(*(column.to_pylist() for column in batch.columns)):
                held.append(turn)
                size += len(turn[3] or "")
                if len(held) >= STRETCH_TURNS or size > STRETCH_CHARACTERS:
                    yield row()
                    number, held, size = number + 1, [], 0
        if held:
            yield row()

    spark = conversations.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    turns = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text",
                                 F.xxhash64("role", "text").alias("mark"))
    order = ["conv_id", "turn", "mark"]
    return turns.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("mark").mapInArrow(cut, _STRETCH)


def _groups(conv_ids: list) -> list[tuple[int, int]]:
    """Begin and end of each conversation among neighbouring turns."""
    cuts = [0, *(i for i in range(1, len(conv_ids)) if conv_ids[i] != conv_ids[i - 1]), len(conv_ids)]
    return list(zip(cuts[:-1], cuts[1:]))


def _boundaries(stretches: DataFrame) -> DataFrame:
    """The states in which conversations that span several stretches enter and leave each of them.

    Only the first and last conversation of a stretch can go on elsewhere, so only those
    are costed, and only small tables are brought together.
    """

    def cost(batches):
        for batch in batches:
            rows = []
            for number, conv_ids, roles in zip(*(column.to_pylist() for column in batch.columns)):
                groups = _groups(conv_ids)
                for begin, end in {groups[0], groups[-1]}:
                    table = stretch_costs([role_of(role) for role in roles[begin:end]])
                    rows.append((conv_ids[begin], number, table.ravel().tolist()))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.float64()))],
                names=["conv_id", "stretch", "costs"])

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("stretch")
        tables = [np.asarray(costs).reshape(4, 4) for costs in rows["costs"]]
        best = [np.array([0, np.inf, np.inf, np.inf])]
        for table in tables:
            best.append((best[-1][:, None] + table).min(axis=0))
        states = [int(np.argmin(best[-1]))]
        for before, table in zip(best[-2::-1], tables[::-1]):
            states.append(int(np.argmin(before + table[:, states[-1]])))
        states.reverse()
        place = np.arange(len(rows))
        return pd.DataFrame({"stretch": rows["stretch"], "conv_id": rows["conv_id"], "enters": states[:-1],
                             "leaves": states[1:], "first": place == 0, "last": place == len(rows) - 1})[:len(rows) if len(rows) > 1 else 0]

    tables = stretches.select("stretch", "conv_ids", "roles").mapInArrow(
        cost, "conv_id bigint, stretch bigint, costs array<double>")
    states = tables.groupBy("conv_id").applyInPandas(
        connect, "stretch bigint, conv_id bigint, enters int, leaves int, first boolean, last boolean")
    return states.groupBy("stretch").agg(
        F.collect_list(F.struct("conv_id", "enters", "leaves", "first", "last")).alias("open"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Repair and render every conversation of ``conversations`` (conv_id, turn, role, text).

    Returns one row for each turn: conv_id, turn, place (ascending within a conversation),
    role, change (what was done: keep, merge, relabel, insert, or several joined by +) and
    rendered. The rendered pieces of a conversation, joined in order of place, are the whole
    chat; no conversation is ever put together in one task. Turns are ordered by ``turn``,
    null ones first; equal ones, such as repeated rows, by a hash of their content. An
    unknown or null role takes the cheapest role, a null text is an empty one, and turns
    without a conv_id form one conversation.
    """
    stretches = materialize(_stretches(conversations), "stretches")
    boundaries = _boundaries(stretches)

    def write(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds = {b["conv_id"]: b for b in row["open"] or []}
                columns = [[] for _ in range(6)]
                for begin, end in _groups(row["conv_ids"]):
                    conv_id = row["conv_ids"][begin]
                    own = bounds.get(conv_id) or {"enters": START, "leaves": None, "first": True, "last": True}
                    steps = repair([role_of(role) for role in row["roles"][begin:end]], own["enters"], own["leaves"])
                    for i, step in enumerate(steps, begin):
                        change = "+".join(name for name, done in (
                            ("relabel", step.relabelled), ("merge", step.merged), ("insert", step.inserted)) if done)
                        piece = render(step, row["texts"][i], own["first"] and i == begin, own["last"] and i == end - 1)
                        for column, value in zip(columns, (conv_id, row["turns"][i], (row["stretch"] << 10) + i,
                                                           ROLES[step.state - 1], change or "keep", piece)):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(),) * 3 + (pa.string(),) * 3)],
                    names=["conv_id", "turn", "place", "role", "change", "rendered"])

    return stretches.join(boundaries, "stretch", "left").mapInArrow(write, REPAIRED)
