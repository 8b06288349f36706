"""Monthly fees per plan owner from raw landed records, whose field types drift between days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.functions.json import is_numeric_type, numeric_text, variant_type
from silt.plans.discovery import MARKERS, excluded
from silt.plans.feed import is_json_object, trimmed
from silt.tables import read_table


def _member(name: str) -> Column:
    """The record's first non-null field of that name in any case."""
    return F.get(F.filter(F.map_entries("fields"), lambda e: (F.lower(e["key"]) == name) & e["value"].isNotNull()), 0)["value"]


def plan_fee_report(records: DataFrame, plan_owners: DataFrame, folder: str = "lake/fees/") -> DataFrame:
    """Fees charged and waived per plan owner and month.

    ``records`` (file_key, line) are landed lines; those below ``folder`` that are one JSON object
    count, marker files aside.  The month comes from the ``datenum=`` folder.  An amount may be a
    number or its text, and an owner's id either; a missing id is a group of its own.
    """
    lines = records.where(F.col("file_key").startswith(folder) & ~excluded(F.col("file_key"), MARKERS))
    fees = (lines.select("file_key", trimmed("line").alias("line")).where(is_json_object(F.col("line")))
                 .select("file_key", F.try_variant_get(F.try_parse_json("line"), "$", "map<string, variant>").alias("fields"))
                 .select(F.regexp_extract("file_key", "/datenum=([0-9]{6})[^/]*/", 1).alias("month"), _member("plan_owner_id").alias("owner"),
                         _member("amount").alias("amount"), _member("waived").alias("waived")))
    amount = F.when(is_numeric_type(variant_type(F.col("amount"), "$")), F.try_variant_get("amount", "$", "double")).otherwise(
        F.when(variant_type(F.col("amount"), "$") == "STRING", numeric_text(F.try_variant_get("amount", "$", "string"))))
    waived = (variant_type(F.col("waived"), "$") == "BOOLEAN") & F.try_variant_get("waived", "$", "boolean")
    typed = fees.select(F.try_variant_get("owner", "$", "string").alias("plan_owner_id"), F.when(F.col("month") != "", F.col("month")).alias("month"),
                        F.coalesce(amount, F.lit(0.0)).alias("amount"), F.coalesce(waived, F.lit(False)).alias("waived"))
    totals = typed.groupBy("plan_owner_id", "month").agg(
        F.count(F.lit(1)).alias("fee_count"), F.sum(F.when(~F.col("waived"), F.col("amount")).otherwise(0.0)).alias("charged_amount"),
        F.sum(F.when(F.col("waived"), F.col("amount")).otherwise(0.0)).alias("waived_amount"))
    return totals.join(plan_owners.select("plan_owner_id", "owner_name"), "plan_owner_id", "left").select(
        "plan_owner_id", "month", "owner_name", "fee_count", "charged_amount", "waived_amount")


def plan_fee_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A member name may occur twice in an object; one of its values counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return plan_fee_report(read_table(spark, tables_dir, "lake_records"), read_table(spark, tables_dir, "plan_owners"))


#: Fees charged and waived per plan owner and month.
PLAN_FEE_REPORT_SQL = r"""
WITH t AS (SELECT regexp_extract(file_key, '/datenum=([0-9]{6})', 1) AS month, trim(line, ' ' || chr(13)) AS x FROM lake_records
           WHERE starts_with(file_key, 'lake/fees/') AND NOT regexp_matches(file_key, '(^|/)_MANIFEST$')),
v AS (SELECT nullif(month, '') AS month, CASE WHEN json_valid(x) THEN x END AS x FROM t WHERE json_valid(x)),
o AS (SELECT * FROM v WHERE json_type(x) = 'OBJECT'),
f AS (SELECT month, (SELECT any_value(value) FROM json_each(x) WHERE lower(key) = 'plan_owner_id' AND type <> 'NULL') AS owner,
             (SELECT any_value(value) FROM json_each(x) WHERE lower(key) = 'amount' AND type <> 'NULL') AS amount,
             (SELECT any_value(value) FROM json_each(x) WHERE lower(key) = 'waived' AND type <> 'NULL') AS waived FROM o),
g AS (SELECT month, owner ->> '$' AS plan_owner_id, coalesce(CAST(waived AS VARCHAR) = 'true', false) AS waived,
             CASE WHEN json_type(amount) <> 'BOOLEAN' THEN coalesce(TRY_CAST(amount ->> '$' AS DOUBLE), 0) ELSE 0 END AS amount FROM f)
SELECT g.plan_owner_id, month, any_value(owner_name) AS owner_name, count(*) AS fee_count,
       coalesce(sum(amount) FILTER (WHERE NOT waived), 0) AS charged_amount, coalesce(sum(amount) FILTER (WHERE waived), 0) AS waived_amount
FROM g LEFT JOIN plan_owners p ON p.plan_owner_id = g.plan_owner_id GROUP BY 1, 2
"""
