"""Approximate dashboards: distinct counts, quantiles and heavy-hitter pages.

Sketches (HyperLogLog++ and Greenwald-Khanna via ``approx_count_distinct`` and
``percentile_approx``) merge partial states across tasks, so their memory per group is
fixed however many rows a group holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.functions.dates import utc_date
from silt.functions.text import normalize_path, strip_ws
from silt.plans.pageviews import distinct_events
from silt.plans.participants import current_records, participants_table
from silt.tables import read_table


def approx_daily_users(pageviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day (copies of a row cannot inflate a distinct count)."""
    return pageviews.groupBy(utc_date("time").alias("date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


def approx_distinct_participants(participants: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct non-null userIds per record keeper over all days."""
    return participants.groupBy("recordKeeperId").agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("approx_participants"))


def approx_salary_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile salary per plan owner.

    With ``accuracy`` a, each returned value is an actual salary whose rank is within
    n / a of the exact one.
    """
    s = current.where(F.col("salary").isNotNull())
    agg = s.groupBy("planOwnerId").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("salary", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("planOwnerId", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_pages(pageviews: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Pages holding at least ``support`` of their site's events, with estimated event counts.

    One frequent-items sketch per site replaces a row per page: tasks sketch their events and the
    sketches merge.  A count is off by at most 3.5 / ``tracked`` of the site's events.  Every page
    with ``support`` is reported and none with half of it, as the cut lies between the two.
    """
    events = distinct_events(pageviews, ["domain", "path"]).select(
        F.lower(strip_ws("domain")).alias("domain"), normalize_path("path").alias("path"))
    most = math.ceil(2 / support)
    sites = events.groupBy("domain").agg(F.count(F.lit(1)).alias("events"), F.expr(f"approx_top_k(path, {most}, {tracked})").alias("top"))
    return (sites.select("domain", "events", F.inline("top")).where(F.col("count") >= 0.75 * support * F.col("events"))
                 .select("domain", F.col("item").alias("path"), F.col("count").alias("approx_events")))


def approx_daily_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_users(read_table(spark, tables_dir, "pageviews"))


def approx_distinct_participants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_participants(read_table(spark, tables_dir, "participants"))


def approx_salary_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_salary_quantiles(current_records(participants_table(spark, tables_dir), ["salary"]))


def approx_top_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_pages(read_table(spark, tables_dir, "pageviews"))
