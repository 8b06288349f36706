"""Drifting folders of JSON lines become catalog tables with merged, widened schemas."""

import pytest
from pyspark.sql import functions as F

from silt.plans import discovery


def _files(root, files):
    for key, lines in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text("\n".join(lines) + "\n")


@pytest.fixture()
def lake(tmp_path):
    # Made-up records, some of them deliberately broken.
    root = tmp_path / "lake +é"
    _files(root, {
        "app/views/datenum=20200101/a.json": ['{"id": 1, "n": 1, "flag": true}', '{"id": 2, "n": 7', ""],
        "app/views/datenum=20200102/upload_1/b.json": ['{"id": 3, "n": 2.5, "Flag": false, "gone": null, "DateNum": "x"}'],
        "app/views/datenum=20200102/upload_1/skip.tmp": ['{"id": 99}'],
        "app/views/datenum=20200103/_MANIFEST": ['{"entries": 1}'],
        "app/users/part-0.json": ['{"code": "007", "Full Name": "A", "more": {"x": [1]}}', '{"code": 8, "full_name": "B"}'],
        "fees/keeper=a%20b/datenum=1/c.json": ['{"amount": 5}', '{"amount": "n/a"}'],
    })
    return root


def test_tables_hold_merged_columns(spark, lake, tmp_path):
    targets = {str(lake / "app"): "t1_", str(lake / "fees"): "t2_"}
    for _ in range(2):  # a second discovery replaces the tables of the first
        report = discovery.lake_discovery(spark, targets, str(tmp_path / "tables"), ("**/_MANIFEST", "**/*.tmp")).collect()
    assert {(r.table_name, r.column_name): (r.data_type, r.is_partition, r.records, r.rows) for r in report} == {
        ("t1_views", "id"): ("bigint", False, 2, 2), ("t1_views", "n"): ("double", False, 2, 2), ("t1_views", "flag"): ("boolean", False, 2, 2),
        ("t1_views", "gone"): ("string", False, 1, 2), ("t1_views", "datenum_field"): ("string", False, 1, 2),
        ("t1_views", "datenum"): ("string", True, 2, 2), ("t1_users", "code"): ("string", False, 2, 2),
        ("t1_users", "full_name"): ("string", False, 2, 2), ("t1_users", "more"): ("string", False, 1, 2),
        ("t2_fees", "amount"): ("string", False, 2, 2), ("t2_fees", "keeper"): ("string", True, 2, 2), ("t2_fees", "datenum"): ("string", True, 2, 2)}
    views = spark.table("t1_views").select("id", "n", "flag", "gone", "datenum_field", "datenum").collect()
    assert {tuple(r) for r in views} == {(1, 1.0, True, None, None, "20200101"), (3, 2.5, False, None, "x", "20200102")}
    assert {tuple(r) for r in spark.table("t1_users").select("code", "full_name", "more").collect()} == {("007", "A", '{"x":[1]}'), ("8", "B", None)}
    assert {(r.amount, r.datenum) for r in spark.table("t2_fees").collect()} == {("5", "1"), ("n/a", "1")}


def test_other_tables_are_left_alone(spark, lake, tmp_path):
    spark.sql("CREATE TABLE IF NOT EXISTS kept_fees (x INT) USING parquet")
    with pytest.raises(ValueError):
        discovery.lake_discovery(spark, {str(lake / "fees"): "kept_"}, str(tmp_path / "tables"))
    assert spark.table("kept_fees").columns == ["x"]


def test_file_patterns(spark):
    keys = {"_MANIFEST": True, "a/b/_MANIFEST": True, "a/_MANIFEST.json": False, "a/x.tmp": False, "x.tmp": True, "raw/a/b": True}
    rows = spark.createDataFrame([(k,) for k in keys], "key string")
    patterns = ("**/_MANIFEST", "*.tmp", "raw/**")
    assert {r.key: r.out for r in rows.select("key", discovery.excluded(F.col("key"), patterns).alias("out")).collect()} == keys
