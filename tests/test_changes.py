"""Changes between deliveries, and the follow-up list of open enrollments."""

import datetime as dt
import random

from silt.plans.changes import PARTICIPANT_CHANGES_SQL, participant_changes, participant_changes_job
from tests.conftest import assert_same_rows


def test_changes_match_sql(spark, tdir, duck):
    got = participant_changes_job(spark, tdir).selectExpr("* EXCEPT (changed_columns)", "array_join(changed_columns, ',') AS changed")
    assert got.count() > 0
    assert_same_rows(got, duck, f"SELECT * EXCLUDE (changed_columns), array_to_string(changed_columns, ',') FROM ({PARTICIPANT_CHANGES_SQL})")


def test_what_counts_as_a_change(spark):
    schema = ("userId string, planOwnerId string, recordKeeperId string, datenum string, lastUpdated string, salary double, "
              "tags array<string>, accounts map<string,struct<a:string,b:string>>, stoplightData struct<x:string,lastUpdated:string,stoplightLastUpdated:string>")
    one = (1.0, ["a", None], {"k": ("x", None), "l": None}, ("r", "t1", "t1"))
    days = {
        "1": [one, one],
        "2": [(1.0, ["a", None], {"l": None, "k": ("x", None)}, ("r", "t2", None))],   # only the order of accounts and times
        "3": [(0.0, ["a", None], {"k": (None, "x"), "l": None}, ("r", None, None))],   # a value moves between fields
        "5": [(-0.0, [None, "a"], {"k": (None, "x"), "l": None}, None)],               # a list in another order
        "6": [(0.0, [None, "a"], {"k": (None, "x"), "l": None}, None), (None, [None, "a"], {"k": (None, "x"), "l": None}, None)],
    }
    rows = [(user, None, "r", day, f"at {day}", *values) for user in ("u", None) for day, held in days.items() for values in held]
    found = participant_changes(spark.createDataFrame(rows, schema)).collect()
    want = {"3": ("2", ["accounts", "salary"]), "5": ("3", ["stoplightData", "tags"]), "6": ("5", ["salary"])}
    assert {(r.userId, r.datenum): (r.previous_datenum, r.changed_columns) for r in found} == {(u, d): w for u in ("u", None) for d, w in want.items()}
    assert len(found) == 6
