"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from silt.session import build_session

TABLES = [
    "participants", "participant_feed", "pageviews", "export_users", "sync_manifests",
    "export_files", "lake_ledger", "movies", "plan_owners",
]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="silt-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="silt-tests-"),
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def tdir():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tdir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tdir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def rows_of(df_rows):
    return sorted((tuple(_norm(v) for v in r) for r in df_rows), key=repr)


def assert_same_rows(df, duck_con, sql):
    """The DataFrame and the SQL give the same multiset of rows (floats to 6 places)."""
    got = rows_of(df.collect())
    want = rows_of(duck_con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
