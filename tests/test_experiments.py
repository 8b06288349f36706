"""Experiment results: what exposes a user, and which exposure and visit count."""

import datetime as dt

from silt.plans.experiments import EXPERIMENT_RESULTS_SQL, experiment_results, experiment_results_job
from tests.conftest import assert_same_rows


def test_matches_sql(spark, tdir, duck):
    assert_same_rows(experiment_results_job(spark, tdir), duck, EXPERIMENT_RESULTS_SQL)


def test_first_exposure_and_later_goal(spark):
    def at(minute):
        return dt.datetime(2024, 1, 1, 0, minute)

    def shown(variant, experiment='"e"'):
        return f'{{"variant": {variant}, "experiment": {experiment}}}'

    rows = [
        (1, 1, at(0), shown('"a"'), "/"), (2, 1, at(5), None, " /Savings/Increase/ "),
        (3, 2, at(0), None, "/savings/increase"), (4, 2, at(1), shown('"a"'), "/savings/increase"),     # no visit after the exposure
        (6, 3, at(0), shown('"b"'), "/"), (5, 3, at(0), shown('"a"'), "/"), (7, 3, at(9), shown('"b"'), "/savings/increase"),
        (8, 4, at(0), shown('"b"'), "/"), (8, 4, at(0), shown('"b"'), "/"), (9, 4, at(1), shown('"b"', '"f"'), "/x"),
        (10, 5, at(0), shown("1"), "/"), (11, 5, at(0), "[1]", "/"), (12, 5, at(0), "no json", "/"), (13, 5, at(0), shown("null"), None),
    ]
    found = experiment_results(spark.createDataFrame(rows, "event_id long, user_id long, time timestamp, properties string, path string"))
    assert sorted(map(tuple, found.collect())) == [("e", "a", 3, 2, 2 / 3), ("e", "b", 1, 0, 0.0), ("f", "b", 1, 0, 0.0)]
