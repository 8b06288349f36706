"""The 41-column extract: SQL statements, worked cases, schema stability and the CSV layout."""

import os

import pytest
from pyspark.sql import functions as F

from silt.operators.nested import conform_to_schema
from silt.plans import extract as ex
from silt.plans import participants as pt
from silt.sources.schemas import PARTICIPANT_ROW
from tests.conftest import assert_same_rows

CASES = [
    (ex.participant_extract_job, ex.PARTICIPANT_EXTRACT_SQL),
    (ex.participant_extract_reference_job, ex.PARTICIPANT_EXTRACT_REFERENCE_SQL),
    (ex.participant_extract_by_day_job, ex.PARTICIPANT_EXTRACT_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tdir, duck, job, sql):
    assert_same_rows(job(spark, tdir), duck, sql)


def _doc(user, events=None, accounts=None, **kw):
    row = {f.name: None for f in PARTICIPANT_ROW.fields}
    row.update(userId=user, planOwnerId="p1", recordKeeperId="rk1", datenum="20200101", lastUpdated="t",
               enrollmentData={"enrollmentEvents": events} if events is not None else None, accounts=accounts)
    row.update(kw)
    return row


def _ev(t, tier, channel, reason):
    return {"lastServiceTierChange": t, "serviceTier": tier, "enrollmentChannel": channel, "enrollmentReason": reason}


@pytest.fixture(scope="module")
def worked(spark):
    docs = [
        _doc("u1", [_ev("2020-01-01", "ma", "web", "advice"), _ev("2020-03-01", "oa", "phone", "cancel")],
             {"a1": {"investmentObjective": "I", "payoutAmount": 100.0}, "a2": {"investmentObjective": "G", "payoutAmount": 50.0}}),
        _doc("u2", [_ev("2020-02-01", "ma", "web", "advice")],
             {"a1": {"investmentObjective": "I", "payoutAmount": 10.0}, "a3": {"investmentObjective": "I", "payoutAmount": 20.0}}),
        _doc("u3", [_ev("2020-02-01", "ma", "mail", "promo")], {"a2": {"investmentObjective": "G", "payoutAmount": 5.0}}),
        _doc("u4", [_ev("2020-02-01", "ma", "mail", "promo")], {"a1": {"investmentObjective": "I", "payoutAmount": None}}),
        _doc("u5", [_ev("2020-04-01", "oa", "web", "advice")], None),
        _doc("u6", [], {"a1": {"investmentObjective": "I", "payoutAmount": None}, "a2": {"investmentObjective": "G", "payoutAmount": 7.0}}),
    ]
    return spark.createDataFrame(docs, PARTICIPANT_ROW)


def _by_user(df, cols):
    return {r.userId: tuple(r[c] for c in cols) for r in df.collect()}


def test_worked_enrollment(worked):
    cols = ["enrollmentReason", "enrollmentChannel"]
    assert _by_user(pt.latest_enrollment(worked), cols) == {
        "u1": ("advice", "web"), "u2": ("advice", "web"), "u3": ("promo", "mail"), "u4": ("promo", "mail")}
    ref = _by_user(ex.participant_extract_reference(worked), cols)
    assert ref == {"u1": ("cancel", "web"), "u2": (None, None), "u3": ("promo", "mail"), "u4": ("promo", "mail"),
                   "u5": (None, None), "u6": (None, None)}


def test_worked_payout(worked):
    cols = ["investmentobjectiveiexists", "sumpayoutamount"]
    assert _by_user(ex.participant_extract(worked), cols) == {
        "u1": (True, 100.0), "u2": (True, 30.0), "u3": (False, None), "u4": (True, None), "u5": (False, None),
        "u6": (True, None)}
    assert _by_user(ex.participant_extract_reference(worked), cols) == {
        "u1": (True, 150.0), "u2": (True, 60.0), "u3": (False, None), "u4": (True, None), "u5": (False, None),
        "u6": (True, 7.0)}


def test_duplicates_and_null_keys(spark, worked):
    extra = [_doc("u2", [_ev("2020-02-01", "ma", "web", "advice")],
                  {"a1": {"investmentObjective": "I", "payoutAmount": 10.0}, "a3": {"investmentObjective": "I", "payoutAmount": 20.0}}),
             _doc("u7", None, None, age=30, initContribPct="1.5"), _doc("u7", None, None, age=31, initContribPct="2.5"),
             _doc(None, [_ev("2020-02-01", "ma", "web", "advice")], {"a1": {"investmentObjective": "I", "payoutAmount": 1.0}})]
    df = worked.unionByName(spark.createDataFrame(extra, PARTICIPANT_ROW))
    out = ex.participant_extract(df)
    u2 = out.where("userId = 'u2'").collect()
    assert len(u2) == 1 and u2[0].sumpayoutamount == 60.0
    assert out.where("userId = 'u7'").count() == 2
    nk = out.where(F.col("userId").isNull()).collect()
    assert len(nk) == 1 and nk[0].enrollmentReason is None and nk[0].investmentobjectiveiexists is False


@pytest.mark.parametrize("drop", [[], ["accounts"], ["enrollmentData"], ["stoplightData"], ["accounts", "enrollmentData", "stoplightData"]])
def test_same_schema_whatever_is_absent(spark, tdir, drop):
    raw = spark.read.parquet(os.path.join(tdir, "participants.parquet")).drop(*drop)
    out = ex.participant_extract(conform_to_schema(raw, PARTICIPANT_ROW))
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == ex.OUTPUT_COLUMNS
    assert out.count() > 0


def test_choice_resolution(spark):
    df = spark.createDataFrame([(s,) for s in ["1.5", '{"double": 2.5}', '{"int": 3}', "N/A", "NaN", None]], "x string")
    from silt.functions.json import resolve_choice
    got = [r[0] for r in df.select(resolve_choice("x")).collect()]
    assert got == [1.5, 2.5, None, None, None, None]


def test_by_day_layout(spark, tdir, tmp_path):
    extract = ex.participant_extract(pt.participants_table(spark, tdir))
    report = ex.extract_by_day(spark, extract, str(tmp_path / "out"))
    days = [d for d in os.listdir(tmp_path / "out") if d.startswith("datenum=")]
    assert days and all(k.startswith("recordkeeperid=") for k in os.listdir(tmp_path / "out" / days[0]))
    folder = tmp_path / "out" / days[0] / sorted(os.listdir(tmp_path / "out" / days[0]))[-1]
    header, first = next(f for f in folder.iterdir() if f.suffix == ".csv").read_text().splitlines()[:2]
    assert header.split(",") == [n for n, _ in ex.EXTRACT_COLUMNS]
    assert f"recordkeeperid={first.split(',')[1]}" == folder.name
    back = ex.read_extract(spark, str(tmp_path / "out"))
    cols = [n for n, _ in ex.OUTPUT_COLUMNS]
    assert back.select(*cols).exceptAll(extract.select(*cols)).count() == 0
    assert extract.select(*cols).exceptAll(back.select(*cols)).count() == 0
    assert report.agg(F.sum("rows_written")).first()[0] == extract.count()
