"""Writing files from within tasks through Arrow.

Spark's own writer needs a folder for each partition value and, in a local or mounted folder, a
process for every file's mode.  Where files are many and small, that takes most of the time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

#: Rows and bytes that a task holds to pack them together.
PACKED_ROWS = 200_000
PACKED_BYTES = 128 << 20


def runs(rows: pa.RecordBatch, by: str) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Each value of the column ``by``, in which ``rows`` are sorted, with its rows without that column."""
    values, others, start = pc.run_end_encode(rows.column(by)), rows.drop_columns([by]), 0
    for value, end in zip(values.values.to_pylist(), values.run_ends.to_pylist()):
        yield value, others.slice(start, end - start)
        start = end


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of at least ``PACKED_ROWS`` rows or ``PACKED_BYTES``; the last may be smaller."""
    held, rows, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= PACKED_ROWS or size >= PACKED_BYTES:
            yield pa.Table.from_batches(held)
            held, rows, size = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def pack(batches: Iterable[pa.RecordBatch], by: str) -> Iterator[pa.RecordBatch]:
    """(``by``, packed): the rows of each value of the text column ``by``, compressed by column.

    Packed rows take a small part of the space that single rows take in a shuffle.
    """
    for table in _joined(batches):
        for rows in table.sort_by(by).combine_chunks().to_batches():
            for value, found in runs(rows, by):
                out = pa.BufferOutputStream()
                pq.write_table(pa.Table.from_batches([found]), out, compression="zstd")
                yield pa.record_batch({by: [value], "packed": [out.getvalue().to_pybytes()]})


def unpack(packed: Iterable[pa.BinaryScalar]) -> Iterator[pa.RecordBatch]:
    """The rows that :func:`pack` packed, in large batches."""
    batches = (batch for rows in packed for batch in pq.read_table(pa.BufferReader(rows.as_buffer())).to_batches())
    for table in _joined(batches):
        yield from table.combine_chunks().to_batches()


def write_file(root: str, key: str, parts: Iterable[pa.RecordBatch], fmt: str = "parquet") -> None:
    """Write ``parts`` into the file ``key`` below ``root``; readers see it once it is complete.

    ``fmt`` is parquet, or text for a single column of lines.
    """
    store, base = FileSystem.from_uri(root)
    folder, name = f"{base}/{key}".rsplit("/", 1)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    store.create_dir(folder)
    with store.open_output_stream(unfinished) as out:
        if fmt == "text":
            for rows in parts:
                out.write("".join(f"{line or ''}\n" for line in rows.column(0).to_pylist()).encode())
        else:
            first = next(parts := iter(parts))
            with pq.ParquetWriter(out, first.schema, compression="zstd") as writer:
                for rows in chain([first], parts):
                    writer.write_batch(rows)
    store.move(unfinished, f"{folder}/{name}")
