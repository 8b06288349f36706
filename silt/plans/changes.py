"""Which fields of a participant's record changed from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silt.plans.participants import KEY
from silt.tables import read_table

#: Delivery bookkeeping, which differs every day.
NOT_COMPARED = {*KEY, "datenum", "lastUpdated"}


def _comparable(field: T.StructField) -> Column:
    """A hash that is equal for equal values: nulls count at every level, the order of map entries doesn't."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.MapType):
        value = F.array_sort(F.map_entries(value))
    elif isinstance(field.dataType, T.DoubleType):
        value = value + F.lit(0.0)  # -0.0 is 0.0
    elif field.name == "stoplightData":
        value = value.dropFields("lastUpdated", "stoplightLastUpdated")
    # Spark's hashes skip nulls inside nested values; their JSON does not.
    return F.xxhash64(F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"}))


def participant_changes(participants: DataFrame) -> DataFrame:
    """One row per participant and delivery day on which a column's values differ from the day delivered before.

    A column's values on a day are the set that the participant's rows hold in it, so repeated rows
    change nothing.  Sets are compared as hashes and merged before the shuffle.  The first day gives no row.
    """
    columns = sorted((f for f in participants.schema if f.name not in NOT_COMPARED), key=lambda f: f.name)
    hashed = participants.select(*KEY, "datenum", *[_comparable(f).alias(f"v{k}") for k, f in enumerate(columns)])
    days = hashed.groupBy(*KEY, "datenum").agg(*[F.array_sort(F.collect_set(f"v{k}")).alias(f"v{k}") for k in range(len(columns))])
    by_day = Window.partitionBy(*KEY).orderBy("datenum")
    values = F.struct(*[f"v{k}" for k in range(len(columns))])
    paired = days.select(*KEY, "datenum", values.alias("now"), F.lag(F.struct("datenum", values.alias("values"))).over(by_day).alias("last"))
    changed = F.array_compact(F.array(*[F.when(F.col(f"now.v{k}") != F.col(f"last.values.v{k}"), F.lit(f.name)) for k, f in enumerate(columns)]))
    return (paired.where("last IS NOT NULL")
                  .select(*KEY, "datenum", F.col("last.datenum").alias("previous_datenum"), changed.alias("changed_columns"))
                  .where(F.size("changed_columns") > 0))


def participant_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return participant_changes(read_table(spark, tables_dir, "participants"))


#: Each column's distinct values as JSON by key and day, next to those of the day before.
PARTICIPANT_CHANGES_SQL = """
WITH p AS (SELECT * REPLACE (list_sort(map_entries(accounts)) AS accounts,
             json_merge_patch(to_json(stoplightData), '{"lastUpdated": null, "stoplightLastUpdated": null}') AS stoplightData)
           FROM participants),
texts AS (SELECT userId, planOwnerId, recordKeeperId, datenum,
                 to_json(COLUMNS(* EXCLUDE (userId, planOwnerId, recordKeeperId, datenum, lastUpdated)))::VARCHAR FROM p),
filled AS (SELECT userId, planOwnerId, recordKeeperId, datenum,
                  coalesce(COLUMNS(* EXCLUDE (userId, planOwnerId, recordKeeperId, datenum)), 'no value') FROM texts),
cells AS (UNPIVOT filled ON COLUMNS(* EXCLUDE (userId, planOwnerId, recordKeeperId, datenum)) INTO NAME field VALUE held),
sets AS (SELECT userId, planOwnerId, recordKeeperId, datenum, field, list_sort(list(DISTINCT held)) AS held FROM cells GROUP BY ALL),
pairs AS (SELECT *, lag(held) OVER w AS held_before, lag(datenum) OVER w AS previous_datenum
          FROM sets WINDOW w AS (PARTITION BY userId, planOwnerId, recordKeeperId, field ORDER BY datenum))
SELECT userId, planOwnerId, recordKeeperId, datenum, previous_datenum, list(field ORDER BY field) AS changed_columns
FROM pairs WHERE held <> held_before GROUP BY ALL
"""
