"""Web experiments: which share of each variant's users later visits a goal page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.functions.json import variant_type
from silt.functions.text import normalize_path
from silt.tables import read_table


def experiment_results(pageviews: DataFrame, goal: str = "/savings/increase") -> DataFrame:
    """Per experiment and variant: ``users``, ``converted_users`` and ``conversion_rate``.

    An event exposes its user if its ``properties`` are a JSON object whose members ``experiment``
    and ``variant`` are text.  A user belongs to the variant of the first exposure to an experiment
    and converts by an event on ``goal`` at any later time, so the user's last such event decides.
    """
    properties = F.try_parse_json("properties")
    members = {name: F.when(variant_type(properties, f"$.{name}") == "STRING", F.try_variant_get(properties, f"$.{name}", "string"))
               for name in ("experiment", "variant")}
    exposures = (pageviews.select("user_id", "time", "event_id", members["experiment"].alias("experiment"), members["variant"].alias("variant"))
                          .where("experiment IS NOT NULL AND variant IS NOT NULL")
                          .groupBy("user_id", "experiment").agg(F.min(F.struct("time", "event_id", "variant")).alias("first")))
    goals = pageviews.where(normalize_path("path") == goal).groupBy("user_id").agg(F.max("time").alias("last_goal"))
    users = F.count(F.lit(1))
    converted = F.count_if(F.col("last_goal") > F.col("first.time"))
    return (exposures.join(goals, "user_id", "left").groupBy("experiment", F.col("first.variant").alias("variant"))
                     .agg(users.alias("users"), converted.alias("converted_users"), (converted / users).alias("conversion_rate")))


def experiment_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiment_results(read_table(spark, tables_dir, "pageviews"))


#: First exposures by rank, each with a search for a later visit to the goal page.
EXPERIMENT_RESULTS_SQL = r"""
WITH x AS (SELECT user_id, time, event_id, properties ->> '$.experiment' AS experiment, properties ->> '$.variant' AS variant
           FROM (SELECT * REPLACE (CASE WHEN json_valid(properties) THEN properties END AS properties) FROM pageviews)
           WHERE json_type(properties, '$.experiment') = 'VARCHAR' AND json_type(properties, '$.variant') = 'VARCHAR'),
f AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY user_id, experiment ORDER BY time, event_id, variant) = 1),
g AS (SELECT user_id, time FROM pageviews
      WHERE regexp_replace(lower(regexp_replace(path, '^\s+|\s+$', '', 'g')), '(.)/$', '\1') = '/savings/increase'),
c AS (SELECT *, EXISTS (SELECT 1 FROM g WHERE g.user_id = f.user_id AND g.time > f.time) AS converted FROM f)
SELECT experiment, variant, count(*) AS users, count(*) FILTER (WHERE converted) AS converted_users,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate FROM c GROUP BY 1, 2
"""
