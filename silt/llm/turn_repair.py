"""Repairing the structure of conversations with the cheapest edits, in parallel within one.

A repaired conversation is an optional system message and then user and assistant in turn.
Each message is kept, relabelled or deleted, and empty messages may be inserted; which edits
are cheapest is a shortest path from message to message over four states.

A conversation may hold any share of all messages, so it is cut into chunks that are worked
on at the same time:

1. A chunk needs the costs that the messages behind it still cause, one per state.  It starts
   from a guess, the costs at the end of a conversation, and works backwards.
2. Where the next chunk found other costs than guessed, the chunk is passed again from its end,
   only until old and new costs differ by a constant: before that point no choice changes.
   Passes are repeated until no guess is wrong.
3. With the remaining costs known everywhere, each chunk traces its edits forwards, always
   taking the cheapest and among equals the first by letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silt.llm.words import WHITE_SPACE, two_hashes
from silt.session import checkpoint_root, work_dir

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States by what stands last: nothing, the system message, a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state behind an inserted or relabelled message.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state behind a kept message, by its role's first letter.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Remaining costs at the end of a conversation: what must still be inserted.
END = (0, 2 * INSERT, INSERT, 0)
#: Faults by letter.
BLANK, DUPLICATE, CUT, SOUND = "bdt."

#: Neighbours in legal order, by the first letters of their roles.
LEGAL = ("su", "ua", "au")

Costs = tuple[int, ...]
MESSAGES = "array<struct<role:string,text:string>>"
COUNTS = "initials string, faults string, first_turn long, lowest_turn long, last_turn long, turns long"
CHUNK_ROWS = f"conv_id long, chunk long, {COUNTS}, messages {MESSAGES}"
REPAIR_ROWS = f"conv_id long, chunk long, {COUNTS}, audit string, cost long, repaired {MESSAGES}"
REPORT_ROWS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
               "audit string, repaired_sha256 string")


def edits(initial: str, fault: str) -> list[list[tuple[str, int, int]]]:
    """(letter, cost, state behind) of the edits that a message allows, for each state before it."""
    found = []
    for state in range(4):
        allowed = [("D", DELETE, state)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED if fault == CUT else 0
            if state in KEPT.get(initial, {}):
                allowed.append(("K", extra, KEPT[initial][state]))
            allowed.append(("R", RELABEL + extra, NEXT[state]))
        found.append(allowed)
    return found


EDITS = {(initial, fault): edits(initial, fault) for initial in "suax" for fault in (BLANK, DUPLICATE, CUT, SOUND)}


def costs_before(message: tuple[str, str], behind: Costs) -> Costs:
    """Remaining costs before a message, given those behind it."""
    nothing, system, user, assistant = [min(cost + behind[to] for _, cost, to in allowed) for allowed in EDITS[message]]
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(nothing, INSERT + user), min(system, INSERT + user), user, assistant


def differ_by_constant(a: Costs, b: Costs) -> bool:
    return len({x - y for x, y in zip(a, b)}) == 1


def costs_over(messages: list[tuple[str, str]], end: Costs) -> list[Costs]:
    """Remaining costs before each message and behind the last."""
    costs = [end]
    for message in reversed(messages):
        costs.append(costs_before(message, costs[-1]))
    return costs[::-1]


def mended_start(messages: list[tuple[str, str]], guess: Costs, start: Costs, end: Costs) -> Costs:
    """Costs before ``messages`` with ``end`` behind them, where ``guess`` behind them gave ``start``."""
    for message in reversed(messages):
        if differ_by_constant(guess, end):
            return tuple(cost + end[0] - guess[0] for cost in start)
        guess, end = costs_before(message, guess), costs_before(message, end)
    return end


def trace(messages: list[tuple[str, str]], end: Costs, state: int, last: bool) -> tuple[str, int, int]:
    """(letters, cost, state behind) of the cheapest edits from ``state`` on, the first by letter among equals."""
    costs, letters, total, place = costs_over(messages, end), [], 0, 0
    while place < len(messages) or last and state not in (NOTHING, ASSISTANT):
        steps = [("I", INSERT, NEXT[state], 0)]
        if place < len(messages):
            steps += [(*edit, 1) for edit in EDITS[messages[place]][state]]
        letter, cost, to, moved = min(s for s in steps if s[1] + costs[place + s[3]][s[2]] == costs[place][state])
        letters.append(letter)
        total, place, state = total + cost, place + moved, to
    return "".join(letters), total, state


def _schema(columns: str) -> pa.Schema:
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), MESSAGES: pa.list_(message)}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def _each(batches, work: Callable[[dict], dict], columns: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist([work(row) for row in batch.to_pylist()], schema=_schema(columns))


def _codes(row: dict) -> list[tuple[str, str]]:
    return list(zip(row["initials"], row["faults"]))


def _chunks(batches):
    """Messages (conv_id, turn, role, text, copies, fault) in order, as one row per conversation and batch."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        chunks: list[dict] = []
        for row in batch.to_pylist():
            if not chunks or chunks[-1]["conv_id"] != row["conv_id"]:
                chunks.append({"conv_id": row["conv_id"], "chunk": number, "initials": "", "faults": "", "messages": [],
                               "first_turn": row["turn"], "lowest_turn": None, "last_turn": None, "turns": 0})
                number += 1
            chunk, turn, fault = chunks[-1], row["turn"], row["fault"]
            if turn is not None and turn != chunk["last_turn"]:
                chunk["turns"] += 1
                chunk["lowest_turn"] = turn if chunk["lowest_turn"] is None else chunk["lowest_turn"]
            chunk["last_turn"] = turn
            chunk["initials"] += (row["role"][:1] if row["role"][:1] in KEPT else "x") * row["copies"]
            chunk["faults"] += fault + (BLANK if fault == BLANK else DUPLICATE) * (row["copies"] - 1)
            if fault not in (BLANK, DUPLICATE):
                chunk["messages"].append({"role": row["role"], "text": row["text"]})
        yield pa.RecordBatch.from_pylist(chunks, schema=_schema(CHUNK_ROWS))


def _guessed(row: dict) -> dict:
    return {**row, "guess": END, "start": costs_over(_codes(row), END)[0]}


def _mended(row: dict) -> dict:
    return {**row, "guess": row["end"], "start": mended_start(_codes(row), row["guess"], row["start"], row["end"])}


def _ways_through(row: dict) -> dict:
    """The state behind a chunk for each state before it."""
    return {**row, "behind": [trace(_codes(row), row["end"] or END, state, not row["end"])[2] for state in range(4)]}


def _states(table: pa.Table) -> pa.Table:
    """The state before each chunk of one conversation, from rows (chunk, behind)."""
    state, found = NOTHING, []
    for row in table.sort_by("chunk").to_pylist():
        found.append({"chunk": row["chunk"], "state": state})
        state = row["behind"][state]
    return pa.Table.from_pylist(found, schema=_schema("chunk long, state long"))


def _repaired(row: dict) -> dict:
    """A chunk's edits and the messages that they leave."""
    state, left, codes, repaired = row["state"] or NOTHING, iter(row["messages"]), iter(_codes(row)), []
    audit, cost, _ = trace(_codes(row), row["end"] or END, state, not row["end"])
    for letter in audit:
        initial, fault = next(codes) if letter != "I" else ("", BLANK)
        message = next(left) if fault not in (BLANK, DUPLICATE) else {"text": ""}
        if letter == "D":
            continue
        state = KEPT[initial][state] if letter == "K" else NEXT[state]
        repaired.append(message if letter == "K" else {"role": ROLES[state], "text": message["text"]})
    return {**row, "audit": audit, "cost": cost, "repaired": repaired}


def _right_costs(codes: DataFrame) -> DataFrame:
    """(conv_id, chunk, end): the costs behind each chunk up to a constant, null for a conversation's last."""
    rows = "conv_id long, chunk long, guess array<long>, start array<long>"
    known = codes.mapInArrow(partial(_each, work=_guessed, columns=rows), rows).checkpoint()
    while True:
        ends = known.withColumn("end", F.lead("start").over(Window.partitionBy("conv_id").orderBy("chunk")))
        apart = F.zip_with("end", "guess", lambda a, b: a - b)
        wrong = ends.where(F.size(F.array_distinct(apart)) > 1).checkpoint()
        if wrong.isEmpty():
            return ends.select("conv_id", "chunk", "end")
        mended = wrong.join(codes.drop("conv_id"), "chunk").mapInArrow(partial(_each, work=_mended, columns=rows), rows)
        known = known.join(wrong, "chunk", "left_anti").unionByName(mended).checkpoint()


def repair_turns(messages: DataFrame) -> DataFrame:
    """The cheapest edits that give each conversation of ``messages`` (conv_id, turn, role, text) a legal order.

    Legal are an optional system message and then pairs of a user's and an assistant's, or
    nothing; only the first letter of a role counts.  Messages go by turn (null first), role
    and text.  Each has at most one fault: ``b`` blank, ``d`` duplicate (role and text occurred
    before) or ``t`` truncated (no full stop, question or exclamation mark at the end).  Edits:

    - K keeps a message, D deletes it for 2; blank and duplicate ones must go,
    - R makes it the user's or the assistant's for 1,
    - I inserts an empty message for 5,
    - a truncated message that stays costs 5 more.

    One row per chunk of a conversation, in the order of ``chunk``: ``initials`` and ``faults``
    hold a letter per message (x for other roles), ``audit`` a letter per edit, ``cost`` their
    sum, ``repaired`` the messages left; ``turns`` counts distinct turns from ``lowest_turn`` to
    ``last_turn``.  A null role or text counts as one space, and a null conv_id as one conversation.
    """
    spark = messages.sparkSession
    checkpoint_root(spark)
    h1, h2 = two_hashes(F.struct("role", "text"))
    rows = (messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                            F.coalesce("text", F.lit(" ")).alias("text"))
                    .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
                    .withColumns({"h1": h1, "h2": h2}))
    # Nulls are the smallest within a struct, as they are in the order of turns.
    first = rows.groupBy("conv_id", "h1", "h2").agg(F.min(F.struct("turn")).alias("first")).select(
        F.col("conv_id").alias("_conv"), F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), F.col("first.turn").alias("_turn"))
    is_first = (F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2"))
                & F.col("turn").eqNullSafe(F.col("_turn")))
    seen = F.btrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(seen == "", BLANK).when(F.col("_h1").isNull(), DUPLICATE)
              .when(~F.right(seen, F.lit(1)).isin(*".!?"), CUT).otherwise(SOUND))
    # The beginnings of role and text spread turns with many messages; whole texts are no keys to sample.
    place = ["conv_id", "turn", F.left("role", F.lit(32)), F.left("text", F.lit(32))]
    path = work_dir(spark, "turn_repair")
    (rows.join(first, is_first, "left").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))
         .repartitionByRange(*place).sortWithinPartitions(*place, "role", "text")
         .mapInArrow(_chunks, CHUNK_ROWS).write.parquet(path))
    chunks = spark.read.parquet(path)

    codes = chunks.select("conv_id", "chunk", "initials", "faults")
    ends = _right_costs(codes).checkpoint()
    ways = "conv_id long, chunk long, behind array<long>"
    of_conversation = Window.partitionBy("conv_id")
    parts = ends.withColumn("parts", F.count(F.lit(1)).over(of_conversation)).where("parts > 1").drop("conv_id", "parts")
    states = (parts.join(codes, "chunk").mapInArrow(partial(_each, work=_ways_through, columns=ways), ways)
                   .groupBy("conv_id").applyInArrow(_states, "chunk long, state long"))
    return (chunks.join(ends.drop("conv_id"), "chunk").join(states, "chunk", "left")
                  .mapInArrow(partial(_each, work=_repaired, columns=REPAIR_ROWS), REPAIR_ROWS))


def _reports(batches):
    """One row per conversation from its chunks in order; only letters are held, texts pass by."""
    now, digest = None, None

    def finished() -> list[dict]:
        return [] if now is None else [{**now, "gaps": now["gaps"] and now["last_turn"] - now["lowest_turn"] + 1 - now["gaps"],
                                        "audit": "".join(now["audit"]), "repaired_sha256": digest.hexdigest()}]

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or now["conv_id"] != row["conv_id"]:
                done += finished()
                digest = hashlib.sha256()
                now = {"conv_id": row["conv_id"], "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                       "audit": [], "lowest_turn": None, "last_turn": None, "last": "", "between": ""}
            initials = now["last"] + row["initials"]
            now["illegal"] += sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            now["last"] = initials[-1]
            for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT)):
                now[name] += row["faults"].count(letter)
            now["gaps"] += row["turns"] - (row["first_turn"] is not None and row["first_turn"] == now["last_turn"])
            now["lowest_turn"] = row["lowest_turn"] if now["lowest_turn"] is None else now["lowest_turn"]
            now["last_turn"] = row["last_turn"]
            now["cost"] += row["cost"]
            now["audit"].append(row["audit"])
            for message in row["repaired"]:
                digest.update(f"{now['between']}{message['role']}:{message['text']}".encode())
                now["between"] = "\n"
        yield pa.RecordBatch.from_pylist(done, schema=_schema(REPORT_ROWS))
    yield pa.RecordBatch.from_pylist(finished(), schema=_schema(REPORT_ROWS))


def repair_report(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages``; see :func:`repair_turns` for faults and edits.

    ``gaps`` counts missing turns between the lowest and the highest, ``illegal`` neighbours out
    of order before the repair; ``repaired_sha256`` is the digest of the repaired ``role:text``,
    joined by line breaks.
    """
    return (repair_turns(messages).repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
            .mapInArrow(_reports, REPORT_ROWS))
