"""Delivered export folders: audit against manifests, rewrite by date, and erasure of users."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from silt.plans import compaction, delivery
from silt.sources.scans import file_inventory, manifest_scan


def _write_object(spark, rows, schema, path):
    """One Parquet file at exactly ``path``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}.parts")
    part = next(f for f in os.listdir(f"{path}.parts") if f.startswith("part-"))
    os.rename(f"{path}.parts/{part}", path)
    for left in os.listdir(f"{path}.parts"):
        os.remove(f"{path}.parts/{left}")
    os.rmdir(f"{path}.parts")


@pytest.fixture()
def export(spark, tmp_path):
    root = tmp_path / "export +ü"
    for folder in ("manifests", "sync_1/pageviews/deep", "sync_1/users", "sync_2/users", "sync_9/pageviews"):
        os.makedirs(root / folder)
    for key, n in {"sync_1/pageviews/a b+c.avro": 3, "sync_1/pageviews/deep/é%.avro": 2, "sync_9/pageviews/x.avro": 4}.items():
        _write_object(spark, [(k, "p") for k in range(n)], "event_id long, path string", str(root / key))
    _write_object(spark, [(1,), (1,)], "user_id long", str(root / "sync_1/users/u.avro"))
    listed = {
        "sync_1": [{"name": "pageviews", "files": ["sync_1/pageviews/a b+c.avro", "sync_1/pageviews/gone.avro"]},
                   {"name": "pageviews", "files": ["sync_1/pageviews/a b+c.avro"]}, {"name": "users", "files": ["sync_1/users/u.avro"]},
                   {"files": ["sync_1/nameless.avro"]}],
        "sync_2": [{"name": "users", "files": []}, {"name": "sessions", "files": None}],
        "sync_3": [],
    }
    for sync, tables in listed.items():
        (root / f"manifests/{sync}.json").write_text(json.dumps({"dump_id": 1, "tables": tables}, indent=2))
    return str(root)


def test_audit_finds_missing_and_unlisted_files(spark, export):
    got = {tuple(r) for r in delivery.delivery_audit(spark, export).collect()}
    assert got == {("sync_1", "pageviews", True, 2, 1, 1, 5), ("sync_1", "users", True, 1, 0, 0, 2), ("sync_2", "users", True, 0, 0, 0, 0),
                   ("sync_2", "sessions", True, 0, 0, 0, 0), ("sync_9", "pageviews", False, 0, 0, 1, 4)}


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for k in range(60):
        os.makedirs(tmp_path / f"sync_{k}/users")
        (tmp_path / f"sync_{k}/users/u.avro").write_text("")
    os.makedirs(tmp_path / "manifests")
    (tmp_path / "manifests/sync_1.json").write_text('{"tables": []}')
    spark.sparkContext.setJobGroup("listing", "")
    delivery.delivery_audit(spark, str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism


def test_scans_of_files_and_manifests(spark, export):
    stored = {r.key: r for r in file_inventory(spark, export).collect()}
    assert {"manifests/sync_1.json", "sync_1/pageviews/deep/é%.avro"} < set(stored) and len(stored) == 7
    assert stored["sync_9/pageviews/x.avro"].size_bytes == os.path.getsize(f"{export}/sync_9/pageviews/x.avro")
    manifests = {r.sync_id: len(r.tables) for r in manifest_scan(spark, f"{export}/manifests").collect()}
    assert manifests == {"sync_1": 4, "sync_2": 2, "sync_3": 0}


def test_compaction_keeps_rows_and_bounds_files(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, 22, tzinfo=dt.timezone.utc)
    sizes = {0: 5000, 1: 100, 2: 1, 3: 1700}
    rows = [(k % 7, start + dt.timedelta(days=day, minutes=k % 100), None if k % 3 else "", "same") for day, n in sizes.items() for k in range(n)]
    given = spark.createDataFrame(rows + [(1, None, "undated", "x")], "user_id long, time timestamp, title string, path string").repartition(5).checkpoint()
    out = str(tmp_path / "by_date")
    for _ in range(2):
        compaction.compact_by_date(given, "time", out, most=1000, planned=750)
        report = {r.date and (r.date - start.date()).days: (r.row_count, r.file_count) for r in compaction.written_dates(spark, out).collect()}
        assert {day: n for day, (n, _) in report.items()} == sizes | {None: 1}
        assert all(files <= -(-n // 500) for n, files in report.values())
    back = spark.read.parquet(out)
    per_file = back.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    assert per_file <= 1000
    assert back.drop("date").exceptAll(given).isEmpty() and given.exceptAll(back.drop("date")).isEmpty()


def _files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, files in os.walk(root) for f in files
            if f.endswith(".parquet")}


def _stored(spark, root):
    rows = [(1, "a", "007"), (1, "a", "007"), (2, None, "007"), (3, "", "8"), (None, "x", "8"), (2, "b", "s p+/é"), (2, "c", "s p+/é"), (1, "d", "x"), (5, "e", "x")]
    spark.createDataFrame(rows, "user_id long, text string, sync_id string").write.partitionBy("sync_id").parquet(root)
