"""Which campaign brought a visitor to a confirmed enrollment.

A touch is an event that names a campaign.  Each confirmation takes the user's latest touch up
to itself, however long ago.  Events are compared within each hour of a user, and one row an
hour carries the latest touch on to the hours after it, so a user with very many events is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.functions.text import normalize_path, strip_ws
from silt.tables import read_table

CONFIRMATION = "/enroll/confirm"


def enrollment_attribution(pageviews: DataFrame, confirmation: str = CONFIRMATION) -> DataFrame:
    """One row per event on the ``confirmation`` page, with campaign and time of the user's latest touch.

    Both are null without a touch.  Events are ordered by time, then event_id; copies of an event
    count once, and of different campaigns the smallest text counts.
    """
    named = F.lower(strip_ws("utm_source"))
    events = (pageviews.select("event_id", "user_id", "time", F.when(named != "", named).alias("campaign"),
                               F.coalesce(normalize_path("path") == confirmation, F.lit(False)).alias("confirms"))
                       .where("campaign IS NOT NULL OR confirms")
                       .groupBy("event_id").agg(F.min("user_id").alias("user_id"), F.min("time").alias("time"),
                                                F.min("campaign").alias("campaign"), F.max("confirms").alias("confirms"))
                       .withColumn("hour", F.floor(F.unix_seconds("time") / 3600))
                       .withColumn("touch", F.when(F.col("campaign").isNotNull(), F.struct("time", "event_id", "campaign"))))
    # The greatest (time, event_id) so far is the latest touch.
    so_far = Window.partitionBy("user_id", "hour").orderBy("time", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    confirmed = events.withColumn("within", F.max("touch").over(so_far)).where("confirms").select("event_id", "user_id", "time", "hour", "within")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("user_id", "hour").agg(F.max("touch").alias("touch"))
                     .select("user_id", "hour", F.max("touch").over(earlier).alias("before")))
    latest = F.coalesce("within", "before")
    return confirmed.join(carried, ["user_id", "hour"]).select(
        "event_id", "user_id", "time", latest["campaign"].alias("campaign"), latest["time"].alias("touch_time"))


def enrollment_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_attribution(read_table(spark, tables_dir, "pageviews"))


#: The latest touch of each confirmation, by an ordered scan of each user's events.
ENROLLMENT_ATTRIBUTION_SQL = r"""
WITH e AS (
  SELECT event_id, min(user_id) AS user_id, min(time) AS time, bool_or(coalesce(
           regexp_replace(lower(regexp_replace(path, '^\s+|\s+$', '', 'g')), '(.)/$', '\1') = '/enroll/confirm', false)) AS confirms,
         min(nullif(lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')), '')) AS campaign
  FROM pageviews GROUP BY 1),
t AS (SELECT *, last_value(CASE WHEN campaign IS NOT NULL THEN {'c': campaign, 't': time} END IGNORE NULLS)
                  OVER (PARTITION BY user_id ORDER BY time, event_id ROWS UNBOUNDED PRECEDING) AS touch FROM e)
SELECT event_id, user_id, time, touch.c AS campaign, touch.t AS touch_time FROM t WHERE confirms
"""
