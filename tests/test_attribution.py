"""Campaign attribution against a plain scan, the two extract readings compared, and fee totals."""

import datetime as dt
import random

import pytest

from silt.plans import attribution, extract, fees
from silt.plans.fees import plan_fee_report
from tests.conftest import assert_same_rows

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql", [
    (attribution.enrollment_attribution_job, attribution.ENROLLMENT_ATTRIBUTION_SQL),
    (extract.extract_reading_differences_job, extract.EXTRACT_READING_DIFFERENCES_SQL),
    (fees.plan_fee_report_job, fees.PLAN_FEE_REPORT_SQL),
], ids=["attribution", "differences", "fees"])
def test_matches_sql(spark, tdir, duck, job, sql):
    duck.execute(f"CREATE OR REPLACE VIEW lake_records AS SELECT * FROM read_parquet('{tdir}/lake_records.parquet')")
    assert_same_rows(job(spark, tdir), duck, sql)


def test_latest_touch_before_each_confirmation(spark):
    rng = random.Random(5)
    events = {}
    for k in range(600):
        at = START + dt.timedelta(minutes=rng.choice([0, 1, 59, 60, 61, 5000, 90000]) + 7 * rng.randint(0, 3))
        events[k] = (rng.randint(1, 12), at, rng.choice([None, "", " \t", "News ", "ads", "ADS"]),
                     rng.choice(["/enroll/confirm", " /Enroll/Confirm/ ", "/enroll", None]))
    rows = [(k, *e) for k, e in events.items()]
    # Copies of an event: one names no campaign, one names a smaller and one a greater text.
    rows += [(k, u, at, other, path) for k, (u, at, _, path) in list(events.items())[:60] for other in (None, "aaa", "zzz")]
    rng.shuffle(rows)
    want = {}
    campaign = {k: min((c.strip().lower() for i, _, _, c, _ in rows if i == k and c and c.strip()), default=None) for k in events}
    for k, (user, at, _, path) in events.items():
        if path and path.strip().lower().rstrip("/") == "/enroll/confirm":
            touches = [(e[1], j) for j, e in events.items() if e[0] == user and campaign[j] and (e[1], j) <= (at, k)]
            last = max(touches, default=None)
            want[k] = (user, last and campaign[last[1]], last and last[0].replace(tzinfo=None))
    df = spark.createDataFrame(rows, "event_id long, user_id long, time timestamp, utm_source string, path string")
    got = attribution.enrollment_attribution(df).selectExpr("event_id", "user_id", "campaign", "unix_micros(touch_time) AS t").collect()
    assert len(got) == len(want)
    assert {r.event_id: (r.user_id, r.campaign, r.t and dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.t)) for r in got} == want


def test_readings_compared_by_null_safe_keys(spark, monkeypatch):
    key = "userId string, planOwnerId string, recordKeeperId string, datenum string"
    enrollments, payouts = f"{key}, enrollmentReason string, enrollmentChannel string", f"{key}, sumpayoutamount double"

    def result(name, rows, schema):
        frame = spark.createDataFrame([(k, None, "r", "d", *values) for k, *values in rows], schema)
        monkeypatch.setattr(extract, name, lambda participants: frame)

    result("latest_enrollment", [("same", "a", "b"), (None, "a", None), ("one", "a", "b")], enrollments)
    result("latest_enrollment_reference", [("same", "a", "b"), (None, None, None)], enrollments)
    result("income_payout", [("same", 1e9), ("near", 3.0), ("far", 3.0), ("gone", 0.0), ("none", None)], payouts)
    result("income_payout_reference", [("same", 1e9 + 10), ("near", 3.000002), ("far", 3.00001), ("none", None)], payouts)
    got = {r.userId: tuple(r[4:]) for r in extract.extract_reading_differences(None).collect()}
    assert got == {None: ("a", None, None, None, None, None), "one": ("a", None, "b", None, None, None),
                   "far": (None, None, None, None, 3.0, 3.00001), "gone": (None, None, None, None, 0.0, None)}


def test_fees_of_drifting_records(spark):
    # Made-up fee records, some deliberately broken.
    lines = [("lake/fees/datenum=20240102/a", '{"plan_owner_id": 70, "amount": 1.5, "waived": false}'),
             ("lake/fees/datenum=20240103/up/b", ' {"Plan_Owner_ID": "70", "AMOUNT": "2.5"} '),
             ("lake/fees/datenum=20240103/b", '{"plan_owner_id": "0070", "amount": 4, "waived": true}'),
             ("lake/fees/datenum=20240103/b", '{"plan_owner_id": "0070", "amount": true, "waived": null}'),
             ("lake/fees/datenum=20240103/_MANIFEST", '{"plan_owner_id": "70", "amount": 100}'),
             ("lake/fees/c", '{"amount": "n/a"}'), ("lake/fees/c", '{"amount": 5'), ("lake/other/datenum=20240103/b", '{"amount": 5}')]
    owners = spark.createDataFrame([("70", " Seventy "), ("0070", "Zeros")], "plan_owner_id string, owner_name string")
    got = {tuple(r) for r in plan_fee_report(spark.createDataFrame(lines, "file_key string, line string"), owners).collect()}
    assert got == {("70", "202401", " Seventy ", 2, 4.0, 0.0), ("0070", "202401", "Zeros", 2, 0.0, 4.0), (None, None, None, 1, 0.0, 0.0)}
