"""Conversation repair against a search over whole edit sequences."""

import hashlib
import heapq
import random

import pytest

from silt.llm.turn_repair import repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(messages):
    """(cost, audit, repaired text, faults), found by always extending the cheapest and first sequence."""
    seen, faults = set(), ""
    for role, text in messages:
        bare = text.strip(" \t\n\x0b\f\r")
        faults += "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    open_, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, last, out = heapq.heappop(open_)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(messages) and last in ("", "a"):
            return cost, audit, "\n".join(out), faults
        new = {x: name for x, name in (("u", "user"), ("a", "assistant")) if x in FOLLOWS[last]}
        steps = [(5, "I", 0, x, (f"{name}:",)) for x, name in new.items()]
        if place < len(messages):
            role, text = messages[place]
            extra = 5 * (faults[place] == "t")
            steps.append((2, "D", 1, last, ()))
            if faults[place] in ".t":
                steps += [(1 + extra, "R", 1, x, (f"{name}:{text}",)) for x, name in new.items()]
                if role and role[0] in FOLLOWS[last]:
                    steps.append((extra, "K", 1, role[0], (f"{role}:{text}",)))
        for more, letter, moved, x, said in steps:
            heapq.heappush(open_, (cost + more, audit + letter, place + moved, x, out + said))


def expected(rows):
    conversations = {}
    for conv, turn, role, text in rows:
        conversations.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    want = {}
    for conv, messages in conversations.items():
        messages.sort(key=lambda m: (m[0] is not None, m[0] or 0, *m[1:]))
        cost, audit, repaired, faults = cheapest([m[1:] for m in messages])
        turns = [m[0] for m in messages if m[0] is not None]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
        want[conv] = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, "bdt"),
                      illegal, cost, audit, hashlib.sha256(repaired.encode()).hexdigest())
    return want


@pytest.fixture(scope="module")
def rows():
    """Conversations made up for the test: short ones, odd ones, and one that fills many chunks."""
    rng = random.Random(8)
    said = [None, "", " \n", "Fine.", "Why?", "No!", "cut off", "so. ", "Ends. ", "Ça va"] + [f"Line {k}." for k in range(30)]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "User"]
    out = [(conv, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(said)) for conv in range(60) for _ in range(rng.randint(1, 8))]
    out += [(100, turn, rng.choice(["user", "assistant"]) if turn % 7 == 0 else ["user", "assistant"][turn % 2], f"Turn {turn % 150}.")
            for turn in range(200)]
    out += [(None, 1, "user", "Who?"), (None, 2, "assistant", "Nobody.")] + [(101, None, "user", "Same.")] * 9
    return out


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_report_equals_search(spark, rows, batch):
    """Also where chunks hold three messages, so that guesses are wrong and passes follow."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == expected(rows)


def test_repaired_messages(spark):
    rows = [(1, 1, "system", "Be kind.", 0), (1, 2, "user", "Hello.", 0), (1, 3, "user", "Hello.", 0), (1, 4, "user", "Hi.", 0)]
    row = repair_turns(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.audit, row.cost, row.faults) == ("KKDR", 3, "..d.")
    assert [tuple(m) for m in row.repaired] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi.")]


def test_no_messages(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
