"""Conversations repaired to legal turn order at the least cost, then rendered for training.

A small automaton says which role may follow which.  For each turn, dynamic programming
chooses to keep it, give it another role, merge it into the turn before, or put empty turns
in front of it.  Costs depend on roles alone, so the part of a conversation that one task
holds sums up to a small table: the least cost from each role before it to each role at its
end.  Long conversations are cut between tasks; the driver joins the tables of the cut parts,
two for each task at most, and each task then solves its parts between fixed ends.
"""

from __future__ import annotations

from functools import lru_cache, partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.session import checkpoint_root
from silt.tables import read_table

ROLES = ("system", "user", "assistant")
#: What may follow each role, the start (0) and which role may end a conversation.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
LAST = 3
MERGE, INSERT, RELABEL, NAME = 2, 3, 4, 1
NEVER = 10**15
STATES = range(len(ROLES) + 1)


@lru_cache(None)
def bridge(before: int, role: int) -> tuple[int, ...] | None:
    """The shortest run of empty turns that legally leads from one role to the next; None if there is none."""
    ways, seen = [(before, ())], {before}
    for state, way in ways:
        if role in FOLLOWS[state]:
            return way
        for after in FOLLOWS[state]:
            if after not in seen:
                seen.add(after)
                ways.append((after, (*way, after)))
    return None


@lru_cache(None)
def _step(before: int, given: int, role: int) -> tuple[int, bool]:
    """(cost, merged) of reading a turn of role ``given`` (0: unknown) as ``role`` after ``before``."""
    label = 0 if given == role else RELABEL if given else NAME
    way = bridge(before, role)
    apart = NEVER if way is None else INSERT * len(way)
    return (label + MERGE, True) if before == role and apart > MERGE else (label + apart, False)


@lru_cache(1 << 16)
def _advance(costs: tuple[int, ...], given: int) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """(least cost, the costs above it per role, the best role before) after one more turn."""
    after, origin = [NEVER], [0]
    for role in STATES[1:]:
        cost, before = min((costs[b] + _step(b, given, role)[0], b) for b in STATES)
        after.append(min(cost, NEVER))
        origin.append(before)
    least = min(after)
    return least, tuple(min(c - least, NEVER) for c in after), tuple(origin)


def _walk(given: list[int], entry: int) -> tuple[list[int], list[tuple[int, ...]]]:
    """(cost to end in each role, best earlier roles of each turn) of turns that follow ``entry``."""
    costs, total, origins = tuple(0 if s == entry else NEVER for s in STATES), 0, []
    for role in given:
        least, costs, origin = _advance(costs, role)
        total += least
        origins.append(origin)
    return [total + c for c in costs], origins


def _ending(role: int) -> int:
    return 0 if role == LAST else INSERT * (len(bridge(role, LAST)) + 1)


def repair(given: list[int], entry: int = 0, leave: int | None = None) -> list[int]:
    """The roles of least total cost for turns of roles ``given``, between fixed ends if these are cut off."""
    costs, origins = _walk(given, entry)
    role = min(STATES[1:], key=lambda s: costs[s] + _ending(s)) if leave is None else leave
    roles = []
    for origin in reversed(origins):
        roles.append(role)
        role = origin[role]
    return roles[::-1]


def _given(column) -> list[int]:
    numbers = {name: k for k, name in enumerate(ROLES, 1)}
    return [numbers.get((role or "").strip().lower(), 0) for role in column.to_pylist()]


def _tables(batches):
    """The first and last conversation of a task, with its cost from each role to each role."""
    parts: list[list] = []
    for batch in batches:
        for conv, role in zip(batch.column(0).to_pylist(), _given(batch.column(1))):
            if not parts or parts[-1][0] != conv:
                parts[1:] = [[conv, []]] if parts else []
                parts = parts or [[conv, []]]
            parts[-1][1].append(role)
    task = TaskContext.get().partitionId()
    rows = [(task, str(conv), [c for entry in STATES for c in _walk(given, entry)[0]]) for conv, given in parts]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 3, (pa.int32(), pa.string(), pa.list_(pa.int64())))],
                                     names=["task", "conv", "costs"])


def _joints(tables: list[tuple[int, str, list[int]]]) -> dict[int, tuple[int | None, int | None]]:
    """For each task, the role before its first turn and the role its last turn must end in, where a cut falls."""
    joints: dict[int, list] = {}
    runs: list[list] = []
    for task, conv, costs in tables:
        if runs and runs[-1][-1][1] == conv and runs[-1][-1][0] != task:
            runs[-1].append((task, conv, costs))
        else:
            runs.append([(task, conv, costs)])
    n = len(STATES)
    for run in runs:
        totals, origins = [0 if s == 0 else NEVER for s in STATES], []
        for _, _, costs in run:
            ways = [min((totals[e] + costs[n * e + s], e) for e in STATES) for s in STATES]
            totals = [min(w[0], NEVER) for w in ways]
            origins.append([w[1] for w in ways])
        role = min(STATES[1:], key=lambda s: totals[s] + _ending(s))
        for k in range(len(run) - 1, 0, -1):
            role = origins[k][role]
            joints.setdefault(run[k][0], [None, None])[0] = role
            joints.setdefault(run[k - 1][0], [None, None])[1] = role
    return {task: tuple(ends) for task, ends in joints.items()}


OUTPUT = ("turn", "role", "new_role", "merged", "inserted", "piece")


def _turn(role: int) -> str:
    return f"<|{ROLES[role - 1]}|>\n"


CLOSE = "<|end|>\n"


def _solved(rows: list[tuple], roles: list[int], before: int, closes: bool):
    """The output rows of one conversation, or of the part of it that follows the role ``before``."""
    for k, ((conv, given, turn, role, text), new) in enumerate(zip(rows, roles)):
        merged = _step(before, given, new)[1]
        added = () if merged else bridge(before, new)
        piece = "\n" if merged else (CLOSE if before else "") + "".join(_turn(r) + CLOSE for r in added) + _turn(new)
        piece += text or ""
        if closes and k == len(rows) - 1:
            piece += CLOSE + "".join(_turn(r) + CLOSE for r in ([] if new == LAST else [*bridge(new, LAST), LAST]))
        yield conv, turn, role, ROLES[new - 1], merged, len(added), piece
        before = new


def _render(batches, joints: dict[int, tuple]):
    entry, leave = joints.get(TaskContext.get().partitionId(), (None, None))
    rows: list[tuple] = []
    kinds = None

    def solved(last: bool):
        nonlocal entry
        start, end = entry or 0, leave if last else None
        entry = None
        out = list(zip(*_solved(rows, repair([r[1] for r in rows], start, end), start, end is None)))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names=["conv_id", *OUTPUT])

    for batch in batches:
        kinds = (batch.schema.field(0).type, batch.schema.field(2).type, pa.string(), pa.string(), pa.bool_(), pa.int32(), pa.string())
        columns = [batch.column(0).to_pylist(), _given(batch.column(1)), *(batch.column(k).to_pylist() for k in (2, 1, 3))]
        for row in zip(*columns):
            if rows and rows[-1][0] != row[0]:
                yield solved(False)
                rows = []
            rows.append(row)
    if rows:
        yield solved(True)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in legal order: one row a turn with what it becomes.

    ``new_role`` is the role it takes, ``merged`` whether it continues the turn before,
    ``inserted`` the empty turns put in front.  The ``piece`` texts of a conversation, joined by
    (conv_id, turn), are the rendered conversation, which ends with an assistant turn.

    Turns with equal numbers go by role and text, null numbers come first; repeated rows are
    turns of their own.  Unknown and null roles are named at a low cost, null texts are empty,
    and rows with a null conv_id form one conversation.
    """
    checkpoint_root(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    # The last key tells repeated rows apart, so that any run of turns can be cut.
    ordered = (turns.select("conv_id", "role", "turn", "text", F.monotonically_increasing_id().alias("_row"))
                    .repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row").checkpoint())
    tables = ordered.select("conv_id", "role").mapInArrow(_tables, "task int, conv string, costs array<long>").collect()
    joints = _joints([tuple(row) for row in sorted(tables, key=lambda row: row.task)])
    kinds = {name: ordered.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return ordered.mapInArrow(partial(_render, joints=joints),
                              f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, new_role string, "
                              "merged boolean, inserted int, piece string")


def chat_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, repaired and rendered."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
