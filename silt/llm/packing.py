"""Best-fit packing of documents into training sequences of several permitted lengths.

Texts are cut into pieces that fit the longest sequence and dealt evenly over tasks of
bounded size.  Each task packs its pieces from long to short into the open sequence with the
least room that suffices.  If none does, it opens the length that costs least per token it can
still fill.  At the end every sequence shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from silt.llm.words import SPACED, as_bytes
from silt.tables import read_table

#: Permitted sequence lengths in tokens.
LENGTHS = (512, 1024, 2048, 4096)


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, a linear one, and attention."""
    return 64 + length + length * length / 65536


def _pieces(batches, longest: int):
    """Cuts each text before every ``longest - 1``-th word; the pieces of a text join to the whole text."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            starts = np.flatnonzero(np.diff(SPACED[np.frombuffer(text, np.uint8)], prepend=False, append=False))[0::2]
            cuts = [0, *starts[longest - 1::longest - 1].tolist(), len(text)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                words = min(longest - 1, len(starts) - piece * (longest - 1))
                rows.append((doc_id, piece, words + 1, text[start:end].decode()))
        kinds = (batch.schema.field(0).type, pa.int32(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)],
                                         names=["doc_id", "piece", "n_tokens", "text"])


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, list[int]]:
    """(sequence of each piece, length of each sequence) for pieces of at most ``max(lengths)`` tokens."""
    sequence, used = np.zeros(len(sizes), np.int64), []
    with_room: dict[int, list[tuple[int, int]]] = {}
    rooms, left = 0, int(sizes.sum())  # bit r of rooms is set if a sequence has room for r more tokens
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: (sequence_cost(n) / min(n, left), n))
            number = len(used)
            used.append(0)
        sequence[k] = number
        used[number] += size
        left -= size
        room -= size
        if room:
            with_room.setdefault(room, []).append(number)
            rooms |= 1 << room
    return sequence, [min(n for n in lengths if n >= total) for total in used]


def _pack(batches, lengths: tuple[int, ...]):
    pieces = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if pieces is None or not len(pieces):
        return
    sizes = pieces["n_tokens"].to_numpy()
    sequence, length = best_fit(sizes, lengths)
    order = np.lexsort((-sizes, sequence))
    number, sizes = sequence[order], sizes[order].astype(np.int64)
    first = np.r_[True, number[1:] != number[:-1]]
    before = np.cumsum(sizes) - sizes
    offset = before - before[first][np.cumsum(first) - 1]
    task = TaskContext.get().partitionId() << 33
    packed = pieces.take(pa.array(order))
    columns = {"sequence": pa.array(task + number), "length": pa.array(np.array(length)[number].astype(np.int32)),
               "offset": pa.array(offset.astype(np.int32)), **{name: packed[name] for name in packed.column_names}}
    yield from pa.table(columns).to_batches(max_chunksize=10_000)


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row a piece of ``docs`` (doc_id, text): sequence, length, offset, doc_id, piece, n_tokens, text.

    Tokens are words between white space plus one end mark a piece.  ``offset`` is the piece's
    first token in its sequence.  A null or empty text is one piece with only its end mark;
    repeated rows are packed each.
    """
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, piece int, n_tokens int, text string"
    dealt = texts.mapInArrow(partial(_pieces, longest=max(lengths)), columns).hint("rebalance")
    return dealt.mapInArrow(partial(_pack, lengths=tuple(sorted(lengths))), f"sequence long, length int, offset int, {columns}")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
