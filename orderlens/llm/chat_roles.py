"""Minimum-cost repair of chat roles, and rendering of the repaired turns.

A legal conversation may open with system turns' one instruction and then alternates between user and
assistant, ending with the assistant. Dynamic programming over that automaton finds, for every
conversation, the cheapest mix of keeping turns, changing a role, merging a turn into the one before, and
inserting empty turns.

The cost of a stretch of turns is a small matrix from entry state to exit state. Matrices multiply in the
(min, +) sense, so a conversation of any length is solved in stretches: each task solves the stretches it
holds, the stretches' matrices are chained, and each task then traces its own turns back.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize

# States: nothing yet, or the role of the turn written last.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
ALIASES = {"human": USER, "prompter": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT, "developer": SYSTEM}
RELABEL, MERGE, INSERT = 4, 2, 3
# An unknown or missing role fits any state at a small cost; a merge across roles also pays for the relabel.
UNKNOWN = 1

TEMPLATE = "<|{role}|>\n{text}"
END = "<|end|>\n"


def role_code(role: str | None) -> int:
    """The role's state; 0 for a null or unknown role."""
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES[1:] else ALIASES.get(name, 0)


def _inserted(a: int, b: int) -> list[int] | None:
    """Shortest list of turns to insert after state a so that b may follow; None if b never can."""
    if b in NEXT[a]:
        return []
    return next(([m] for m in NEXT[a] if b in NEXT[m]), None)


def _steps() -> dict[int, list[tuple[int, int, float, str, list[int]]]]:
    """Per role code: every (from, to, cost, action, inserted turns)."""
    steps = {}
    for role in range(4):
        options = []
        for a in range(4):
            for b in (SYSTEM, USER, ASSISTANT):
                change = 0 if role == b else RELABEL if role else UNKNOWN
                action = "keep" if role == b else "relabel"
                inserted = _inserted(a, b)
                if inserted is not None:
                    options.append((a, b, change + INSERT * len(inserted), action, inserted))
                if a == b:
                    options.append((a, b, change + MERGE, "merge", []))
        steps[role] = options
    return steps


STEPS = _steps()
# Leaving a conversation after a user turn takes an empty assistant turn.
LEAVE = np.array([0, INSERT * 2, INSERT, 0], dtype=float)


def chain(costs: np.ndarray, role: int) -> np.ndarray:
    """Costs from each entry state, after one more turn."""
    after = np.full_like(costs, np.inf)
    for a, b, cost, _, _ in STEPS[role]:
        after[:, b] = np.minimum(after[:, b], costs[:, a] + cost)
    return after


def stretch_costs(roles: list[int]) -> np.ndarray:
    """The (entry, exit) cost matrix of a stretch of turns."""
    costs = np.full((4, 4), np.inf)
    np.fill_diagonal(costs, 0)
    for role in roles:
        costs = chain(costs, role)
    return costs


def trace(roles: list[int], entry: int, leave: int) -> list[tuple[int, str, list[int]]]:
    """(role, action, turns inserted before) of each turn on the cheapest way from entry to leave.

    Equal costs fall to the first step listed in STEPS, seen from the last turn back.
    """
    costs = [np.where(np.arange(4) == entry, 0.0, np.inf)]
    for role in roles:
        costs.append(chain(costs[-1][None, :], role)[0])
    state, way = leave, []
    for i in range(len(roles) - 1, -1, -1):
        for a, b, cost, action, inserted in STEPS[roles[i]]:
            if b == state and costs[i][a] + cost == costs[i + 1][state]:
                way.append((state, action, inserted))
                state = a
                break
    return way[::-1]


def _turn(role: int, text: str = "") -> str:
    return TEMPLATE.format(role=ROLES[role], text=text)


def _best_exit(costs: np.ndarray) -> int:
    return int(np.argmin(costs + LEAVE))


def chain_stretches(stretches: list[tuple[int, np.ndarray]]) -> dict[int, tuple[int, int]]:
    """{part: (entry, exit)} of a conversation's stretches, given as (part, cost matrix) in turn order."""
    costs = [np.where(np.arange(4) == START, 0.0, np.inf)]
    for _, matrix in stretches:
        costs.append((costs[-1][:, None] + matrix).min(axis=0))
    state, states = _best_exit(costs[-1]), {}
    for i in range(len(stretches) - 1, -1, -1):
        part, matrix = stretches[i]
        entry = int(np.argmin(costs[i] + matrix[:, state]))
        states[part] = (entry, state)
        state = entry
    return states


def format_stretch(
    roles: list[int], texts: list[str | None], entry: int, leave: int, first: bool, last: bool
) -> list[tuple[str, str, int, str]]:
    """(role, action, turns inserted before, rendered part) of each turn.

    The parts in turn order make the whole formatted conversation. The last turn's part also closes it.
    """
    rows = []
    for i, (role, action, inserted) in enumerate(trace(roles, entry, leave)):
        text = texts[i] or ""
        if action == "merge":
            part = "\n" + text
        else:
            closed = "" if first and i == 0 else END
            part = closed + "".join(_turn(r) + END for r in inserted) + _turn(role, text)
        if last and i == len(roles) - 1:
            missing = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(role, ())
            part += END + "".join(_turn(r) + END for r in missing)
        rows.append((ROLES[role], action, len(inserted), part))
    return rows


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, dict[str, list]]]:
    """(conversation key, its columns as lists) for each conversation in a sorted partition."""
    key, held = None, {}
    for batch in batches:
        keys = batch["conv_key"].to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(batch)] if len(batch) else []
        columns = {c: batch[c].astype(object).where(batch[c].notna(), None).tolist() for c in batch.columns}
        for start, stop in zip(starts, starts[1:]):
            if keys[start] != key:
                if held:
                    yield key, held
                key, held = keys[start], {c: [] for c in columns}
            for c, values in columns.items():
                held[c] += values[start:stop]
    if held:
        yield key, held


def repair_roles(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per turn: its conversation, turn, repaired ``role``, ``action``, ``inserted_before`` and ``rendered``.

    ``action`` is keep, relabel or merge (the text continues the turn before). ``inserted_before`` counts
    empty turns placed in front. Joining a conversation's ``rendered`` in ``position`` order gives the formatted
    conversation. Turns are ordered by number, null first, then by role and text. An exact repeat of a turn is a
    replayed row and is formatted once. A null text is empty; turns with a null conversation form one.
    """
    rows = df.select(
        F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit("")).alias("conv_key"),
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.col(role).alias("role"),
        F.col(text).alias("text"),
    ).distinct()
    order = ["conv_key", "turn", "role", F.xxhash64("text"), "text"]
    # Kept in the checkpoint folder, so that both passes see the same partitions.
    ordered = materialize(rows.repartitionByRange(*order[:4]).sortWithinPartitions(*order))

    def edge_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first and the last conversation of the partition, which may go on in others."""
        part, first, last = TaskContext.get().partitionId(), None, None
        for key, turns in _stretches(batches):
            last = (part, key, stretch_costs([role_code(r) for r in turns["role"]]).ravel().tolist())
            first = first or last
        found = [first] if first == last else [first, last]
        yield pd.DataFrame([x for x in found if x], columns=["part", "key", "costs"])

    # At most two small matrices per partition.
    edges = ordered.mapInPandas(edge_costs, "part int, key string, costs array<double>").collect()
    plans: dict[tuple[int, str], tuple[int, int, bool, bool]] = {}
    for key, group in groupby(sorted(edges, key=lambda e: (e["key"], e["part"])), key=lambda e: e["key"]):
        stretches = [(e["part"], np.array(e["costs"]).reshape(4, 4)) for e in group]
        for part, (entry, leave) in chain_stretches(stretches).items():
            plans[part, key] = (entry, leave, part == stretches[0][0], part == stretches[-1][0])

    names = [conversation, turn, "position", "role", "action", "inserted_before", "rendered"]

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, rows, position = TaskContext.get().partitionId(), [], 0
        for key, turns in _stretches(batches):
            roles = [role_code(r) for r in turns["role"]]
            plan = plans.get((part, key)) or (START, _best_exit(stretch_costs(roles)[START]), True, True)
            found = format_stretch(roles, turns["text"], *plan)
            for conversation_id, number, turn_found in zip(turns["conversation"], turns["turn"], found):
                # Positions grow along a conversation, also from one partition to the next.
                rows.append((conversation_id, number, (part << 40) + position, *turn_found))
                position += 1
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=names, dtype=object)
                rows = []
        yield pd.DataFrame(rows, columns=names, dtype=object)

    kinds = {f.name: f.dataType.simpleString() for f in ordered.schema.fields}
    schema = (
        f"{conversation} {kinds['conversation']}, {turn} {kinds['turn']}, position long, role string, action string, "
        "inserted_before int, rendered string"
    )
    return ordered.mapInPandas(repaired, schema)
