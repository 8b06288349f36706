"""Movie reports against plain SQL, plus the extract's order and the worked example."""

import pytest

from silt.plans import movies
from tests.conftest import assert_same_rows

CASES = [
    (movies.decade_report_job, movies.DECADE_REPORT_SQL),
    (movies.decade_preview_job, movies.DECADE_PREVIEW_SQL),
    (movies.genre_decade_rollup_job, movies.GENRE_DECADE_ROLLUP_SQL),
    (movies.movie_title_dupes_job, movies.MOVIE_TITLE_DUPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tdir, duck, job, sql):
    assert_same_rows(job(spark, tdir), duck, sql)


def test_decade_report_small(spark):
    rows = [("A", 1994, 9.0), ("B", 1999, 7.0), (None, 1990, 2.0), ("C", 2000, None),
            ("D", 2009, 6.0), ("E", 2005, 8.0), ("F", None, 4.0)]
    df = spark.createDataFrame(rows, "movie_title string, year int, rating double")
    got = [tuple(r) for r in movies.decade_report(df).collect()]
    assert got == [(2000, 3, 7.0), (1990, 2, 6.0), (None, 1, 4.0)]


def test_decade_report_written_in_order(spark, tdir):
    out = movies.decade_report_job(spark, tdir).collect()
    counts = [r.movie_count for r in out]
    assert counts == sorted(counts, reverse=True)
    assert len(out) > 1


def test_all_null_titles_decade_kept(spark):
    df = spark.createDataFrame([(None, 1888, 5.0), ("X", 19990, None)], "movie_title string, year int, rating double")
    got = {r.decade: (r.movie_count, r.rating_mean) for r in movies.decade_report(df).collect()}
    assert got == {1880: (0, 5.0), 19990: (1, None)}
