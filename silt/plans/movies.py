"""Movie catalog reports: counts and mean ratings per release decade and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt import session
from silt.functions.dates import floor_bucket
from silt.functions.text import normalize_title
from silt.operators.relational import group_count_mean, top_k
from silt.sources.scans import catalog_scan
from silt.sources.sinks import csv_single_sink
from silt.tables import register_tables

DECADE_REPORT_SCHEMA = "decade BIGINT, movie_count BIGINT, rating_mean DOUBLE"

#: Decade report over a ``movies`` table, as plain SQL.
DECADE_REPORT_SQL = """
SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade,
       count(movie_title) AS movie_count,
       avg(rating) AS rating_mean
FROM movies
GROUP BY 1
"""

#: First ten decades by movie count (ties: smaller decade first, null decade last).
DECADE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY movie_count DESC, decade ASC NULLS LAST) AS INTEGER) AS rank,
       decade, movie_count, rating_mean
FROM (""" + DECADE_REPORT_SQL + """) r
QUALIFY rank <= 10
"""

#: Genre x decade counts with genre subtotals and a grand total.
GENRE_DECADE_ROLLUP_SQL = """
SELECT CASE GROUPING(genre, decade) WHEN 0 THEN 'genre_decade' WHEN 1 THEN 'genre' ELSE 'all' END AS level,
       genre, decade, count(*) AS movies, avg(rating) AS rating_mean
FROM (SELECT genre, CAST(floor(year / 10) * 10 AS BIGINT) AS decade, rating FROM movies) m
GROUP BY ROLLUP (genre, decade)
"""

#: Titles repeated once case and white space are ignored.
MOVIE_TITLE_DUPES_SQL = r"""
SELECT title_norm, count(*) AS rows, count(DISTINCT year) AS years,
       min(year) AS min_year, max(year) AS max_year
FROM (SELECT lower(regexp_replace(regexp_replace(movie_title, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS title_norm,
             year
      FROM movies WHERE movie_title IS NOT NULL) t
GROUP BY title_norm
HAVING count(*) > 1
"""

def report_order() -> list:
    """Largest count first; among equal counts the smaller decade, null decade last."""
    return [F.col("movie_count").desc(), F.col("decade").asc_nulls_last()]


def decade_report(movies: DataFrame) -> DataFrame:
    """(decade, movie_count, rating_mean), largest count first.

    ``movie_count`` counts non-null titles; ``rating_mean`` averages non-null ratings;
    a null year forms its own null decade.  Implausible years are kept as they are.
    """
    bucketed = movies.select(floor_bucket("year").alias("decade"), "movie_title", "rating")
    report = group_count_mean(bucketed, ["decade"], "movie_title", "rating", "movie_count", "rating_mean")
    return report.orderBy(*report_order())


def decade_preview(movies: DataFrame) -> DataFrame:
    """The first ten rows of the decade report with their 1-based rank."""
    ranked = top_k(decade_report(movies), report_order(), 10, rank_name="rank")
    return ranked.select("rank", "decade", "movie_count", "rating_mean")


def genre_decade_rollup(movies: DataFrame) -> DataFrame:
    """Counts and mean ratings per (genre, decade), per genre, and overall.

    ``grouping_id`` tells a subtotal's null apart from a real null genre or decade.
    """
    m = movies.select("genre", floor_bucket("year").alias("decade"), "rating")
    agg = m.rollup("genre", "decade").agg(
        F.count(F.lit(1)).alias("movies"), F.avg("rating").alias("rating_mean"),
        F.grouping_id("genre", "decade").alias("_gid"))
    level = F.when(F.col("_gid") == 0, "genre_decade").when(F.col("_gid") == 1, "genre").otherwise("all")
    return agg.select(level.alias("level"), "genre", "decade", "movies", "rating_mean")


def movie_title_dupes(movies: DataFrame) -> DataFrame:
    """Normalized titles held by more than one row, with their year range."""
    t = movies.where(F.col("movie_title").isNotNull()).select(
        normalize_title("movie_title").alias("title_norm"), "year")
    agg = t.groupBy("title_norm").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("year").alias("years"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    return agg.where(F.col("rows") > 1)


def decade_report_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Read the catalog table, print a ten-row preview, write the whole report as one CSV
    file with a header in report order, and return the written rows."""
    register_tables(spark, tables_dir, ["movies"])
    report = decade_report(catalog_scan(spark, "movies"))
    report.show(10)
    output = output or session.work_dir(spark, "decade_report")
    csv_single_sink(report, output, report_order())
    return spark.read.schema(DECADE_REPORT_SCHEMA).option("header", "true").csv(output)


def decade_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_tables(spark, tables_dir, ["movies"])
    return decade_preview(catalog_scan(spark, "movies"))


def genre_decade_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_tables(spark, tables_dir, ["movies"])
    return genre_decade_rollup(catalog_scan(spark, "movies"))


def movie_title_dupes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_tables(spark, tables_dir, ["movies"])
    return movie_title_dupes(catalog_scan(spark, "movies"))
