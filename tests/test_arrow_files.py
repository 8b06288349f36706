"""Packing rows for a shuffle and writing them from tasks."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from silt.sources import arrow_files


def test_packed_rows_come_back_and_are_small(tmp_path, monkeypatch):
    monkeypatch.setattr(arrow_files, "PACKED_ROWS", 5000)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [{"day": f"d{k % 3}", "id": k, "text": None if k % 5 == 0 else f"page {k % 40}", "parts": [k % 7, None], "time": start + dt.timedelta(seconds=k)}
            for k in range(12_000)]
    given = pa.Table.from_pylist(rows)
    packed = [r for batch in arrow_files.pack(given.to_batches(max_chunksize=1000), "day") for r in zip(batch["day"].to_pylist(), batch["packed"])]
    assert len(packed) == 9 and sum(len(found.as_py()) for _, found in packed) < given.nbytes / 3
    for day in ("d0", "d1", "d2"):
        arrow_files.write_file(str(tmp_path), f"{day}/rows", arrow_files.unpack(found for d, found in packed if d == day))
        back = pq.read_table(tmp_path / day / "rows", partitioning=None).sort_by("id").to_pylist()
        assert back == [{k: v for k, v in r.items() if k != "day"} for r in rows if r["day"] == day]
