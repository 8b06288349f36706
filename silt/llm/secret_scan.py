"""Secrets in documents, found by one automaton for all rules in one pass over the bytes.

The combined automaton reports where matches end.  For each end, the rule's reversed
automaton walks back to the leftmost start after the rule's previous match.  A last exact
check measures the secret itself, so that short values are dropped.

Rules must run up to a byte outside their last class, as ``[0-9a-f]+`` does; the span then
equals what a leftmost, greedy search finds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.automaton import Automaton, compile_rules
from silt.llm.words import as_bytes
from silt.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """``shortest`` applies to the last group of the pattern, or to the match if it has none."""

    kind: str
    pattern: str
    shortest: int = 1


RULES = (
    SecretRule("assign", "(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 6),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{8,}", 24),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", "gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("chat", "xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("signed", "eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+", 30),
)
SPANS = "array<struct<kind:string,start:long,end:long>>"


def _ends(text: bytes, moves: list[int], accepting: int) -> list[tuple[int, int]]:
    """(position, state) after each byte that ends a match."""
    state, found = 0, []
    for place, byte in enumerate(text, 1):
        state = moves[state + byte]
        if state >= accepting:
            found.append((place, state))
    return found


def _start(text: bytes, end: int, bound: int, moves: list[int], back: Automaton) -> int:
    """The leftmost start of a match that ends at ``end``, not before ``bound``; -1 if there is none."""
    state, start = 0, -1
    for place in range(end - 1, bound - 1, -1):
        state = moves[state + text[place]]
        if state == back.dead:
            break
        if state >= back.accepting:
            start = place
    return start


def _scan(batches, rules: tuple[SecretRule, ...], forward: Automaton, backward: list[Automaton]):
    moves = forward.table()
    back = [b.table() for b in backward]
    exact = [re.compile(rule.pattern.encode()) for rule in rules]
    for batch in batches:
        rows = []
        for text in as_bytes(batch.column(1)):
            ends: dict[int, list[int]] = {}
            for place, state in _ends(text, moves, forward.accepting):
                for rule in forward.rules[state]:
                    places = ends.setdefault(rule, [])
                    if places and places[-1] == place - 1:
                        places[-1] = place
                    else:
                        places.append(place)
            spans = []
            for rule, places in ends.items():
                bound = 0
                for end in places:
                    start = _start(text, end, bound, back[rule], backward[rule])
                    if start < 0:
                        continue
                    bound = end
                    match = exact[rule].fullmatch(text, start, end)
                    if match and len(match[match.lastindex or 0]) >= rules[rule].shortest:
                        spans.append((start, rule, end))
            row, at, points = [], 0, 0
            for start, rule, end in sorted(spans):
                points += len(text[at:start].decode())
                at = start
                row.append({"kind": rules[rule].kind, "start": points, "end": points + len(text[start:end].decode())})
            rows.append(row)
        spans = pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), spans], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` holds (kind, start, end) in code points, end exclusive, by start and then in
    the order of the rules; texts without secrets, null and empty texts have none.  Repeated
    rows give repeated results, and a null doc_id stays null.
    """
    patterns = [rule.pattern for rule in rules]
    scan = partial(_scan, rules=rules, forward=compile_rules(patterns),
                   backward=[compile_rules([p], anywhere=False, backwards=True) for p in patterns])
    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of assigned, access-key and hexadecimal secrets and the place of every secret."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
