"""Files missing from a stored lake are landed once, whole, and nothing else changes."""

import glob
import os

from silt.plans.copy_repair import lake_copy_repair


def test_missing_files_are_landed_once(spark, tmp_path):
    rows = [(k % 7, None if k % 5 == 0 else f"v{k % 3}", sync, f"{sync}/t/file {k % 4}") for sync in ("s1", "s2", "s3") for k in range(40)]
    exported = spark.createDataFrame(rows + [(1, "x", "s1", None)], "id long, value string, sync_id string, source_key string")
    ledger = spark.createDataFrame([("lake/manifests/s1.json",), ("lake/manifests/s2.json",), ("lake/manifests/s9.json",), ("other",)], "key string")
    lake = str(tmp_path / "lake")
    (exported.where("sync_id = 's1' AND source_key IN ('s1/t/file 0', 's1/t/file 3')")
             .write.partitionBy("sync_id", "source_key").parquet(f"{lake}/t"))
    before = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{lake}/t/sync_id=*/*/*.parquet")}

    report = lake_copy_repair(spark, {"t": exported, "u": exported}, ledger, lake).collect()
    files = {(sync, f"{sync}/t/file {k}") for sync in ("s1", "s2") for k in range(4)}
    there = {("s1", "s1/t/file 0"), ("s1", "s1/t/file 3")}
    assert {(r.table_name, r.sync_id, r.source_key): r.rows_restored for r in report} == (
        {("t", *file): 10 for file in files - there} | {("u", *file): 10 for file in files})
    for name in ("t", "u"):
        stored = spark.read.parquet(f"{lake}/{name}").select("id", "value", "sync_id", "source_key").collect()
        assert sorted(map(repr, map(tuple, stored))) == sorted(repr(row) for row in rows if row[2] != "s3")
    assert {path: os.stat(path).st_mtime_ns for path in before} == before
    assert lake_copy_repair(spark, {"t": exported, "u": exported}, ledger, lake).count() == 0
