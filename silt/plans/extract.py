"""The flat 41-column participant extract, written as CSV per delivery day and keeper.

Each output row is a participant document flattened to scalars, enriched with the
participant's latest managed-account enrollment (reason, channel) and income-objective
payout (flag, total) for that day.  Rows equal in every column of one day collapse.

Plan shape (per-participant reading): every enrichment is first reduced per record with
higher-order functions over the record's own arrays and map, then combined per (key,
day) by window aggregates.  The whole extract is one scan and one shuffle on the key;
the final de-duplication reuses that partitioning.  The source-faithful reading needs
one cross-participant aggregate per (day, reason, channel) and joins it back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt import session
from silt.functions.json import member_or_text, resolve_choice
from silt.operators.nested import empty_list_flag
from silt.plans.participants import (
    DAY_KEY,
    INCOME_PAYOUT_REFERENCE_SQL,
    INCOME_PAYOUT_SQL,
    LATEST_ENROLLMENT_REFERENCE_SQL,
    LATEST_ENROLLMENT_SQL,
    _payout_total,
    income_payout,
    income_payout_reference,
    latest_enrollment,
    latest_enrollment_reference,
    participants_table,
)
from silt.sources.scans import partition_scan
from silt.sources.schemas import PARTICIPANT_DOCUMENT
from silt.sources.sinks import CSV_OPTIONS, csv_partitioned_sink

#: Output columns of the extract, in order, with their types.
EXTRACT_COLUMNS = [
    ("userId", "string"), ("recordKeeperId", "string"), ("planOwnerId", "string"),
    ("enrollmentReason", "string"), ("enrollmentChannel", "string"),
    ("personalizationlistempty", "boolean"), ("outsideaccountholdingslistempty", "boolean"),
    ("age", "bigint"), ("salary", "double"), ("userStatus", "string"), ("lastRkClickThroughDate", "string"),
    ("retirementAge", "bigint"), ("investmentobjectiveiexists", "boolean"), ("sumpayoutamount", "double"),
    ("serviceTier", "string"), ("initContribPct", "double"), ("initSalary", "double"), ("increasedSavings", "boolean"),
    ("initialInvestmentStoplight", "string"), ("initialSavingsStoplight", "string"),
    ("initialRetirementIncomeStoplight", "string"), ("initialCompanyStockStoplight", "string"),
    ("registrationInvestmentStoplight", "string"), ("registrationSavingsStoplight", "string"),
    ("registrationRetirementIncomeStoplight", "string"), ("investmentStoplight", "string"),
    ("savingsStoplight", "string"), ("retirementIncomeStoplight", "string"), ("riskStoplight", "string"),
    ("diversificationStoplight", "string"), ("companyStockStoplight", "string"), ("tdfStoplight", "string"),
    ("savings", "double"), ("currentRiskValue", "double"), ("currentExpectedReturn", "double"),
    ("marketSigma", "double"), ("unrestrictedCompanyStockPercent", "string"), ("totalLcfAllocationPct", "double"),
    ("json_lastUpdated", "string"), ("stoplightDatalastUpdated", "string"), ("stoplightDatastoplightLastUpdated", "string"),
]

OUTPUT_COLUMNS = [("datenum", "string")] + EXTRACT_COLUMNS

_ENRICHED = {"enrollmentReason", "enrollmentChannel", "investmentobjectiveiexists", "sumpayoutamount"}
_SCALARS = ["userId", "recordKeeperId", "planOwnerId", "age", "salary", "userStatus", "lastRkClickThroughDate",
            "retirementAge", "serviceTier", "initSalary", "increasedSavings", "savings", "currentRiskValue",
            "currentExpectedReturn", "marketSigma", "totalLcfAllocationPct"]
_STOPLIGHTS = [n for n, _ in EXTRACT_COLUMNS if n.endswith("Stoplight")]


def flat_columns() -> dict[str, Column]:
    """The 37 columns that come from the document itself (all but the enrichment)."""
    sd = F.col("stoplightData")
    cols = {n: F.col(n) for n in _SCALARS}
    cols.update({n: sd[n] for n in _STOPLIGHTS})
    cols.update({
        "personalizationlistempty": empty_list_flag("personalizationData"),
        "outsideaccountholdingslistempty": empty_list_flag(sd["outsideAccountHoldings"]),
        "initContribPct": resolve_choice("initContribPct", "double"),
        "unrestrictedCompanyStockPercent": member_or_text(sd["companyStockStoplightData"], "unrestrictedCompanyStockPercent"),
        "json_lastUpdated": F.col("lastUpdated"),
        "stoplightDatalastUpdated": sd["lastUpdated"],
        "stoplightDatastoplightLastUpdated": sd["stoplightLastUpdated"],
    })
    return cols


def _any_key_null() -> Column:
    return F.col("userId").isNull() | F.col("planOwnerId").isNull() | F.col("recordKeeperId").isNull()


def _finish(df: DataFrame) -> DataFrame:
    """Mask enrichment for null keys, order and type the columns, collapse equal rows."""
    masked = df.withColumns({
        "enrollmentReason": F.when(~_any_key_null(), F.col("enrollmentReason")),
        "enrollmentChannel": F.when(~_any_key_null(), F.col("enrollmentChannel")),
        "investmentobjectiveiexists": F.coalesce(F.when(~_any_key_null(), F.col("investmentobjectiveiexists")), F.lit(False)),
        "sumpayoutamount": F.when(~_any_key_null(), F.col("sumpayoutamount")),
    })
    return masked.select(*[F.col(n).cast(t).alias(n) for n, t in OUTPUT_COLUMNS]).dropDuplicates()


def participant_extract(participants: DataFrame, tier: str = "ma", objective: str = "I") -> DataFrame:
    """The extract under the per-participant reading (see module notes for the plan)."""
    ev = F.col("enrollmentData.enrollmentEvents")
    qualifying = F.filter(ev, lambda e: e["serviceTier"] == F.lit(tier))
    income = F.filter(F.map_values("accounts"), lambda v: v["investmentObjective"] == F.lit(objective))
    rec = participants.select(
        "datenum", *[c.alias(n) for n, c in flat_columns().items()],
        F.array_max(F.transform(qualifying, lambda e: F.struct(e["lastServiceTierChange"], e["enrollmentReason"]))).alias("_r"),
        F.array_max(F.transform(qualifying, lambda e: F.struct(e["lastServiceTierChange"], e["enrollmentChannel"]))).alias("_c"),
        F.size(income).alias("_n"),
        F.aggregate(income, F.lit(None).cast("double"),
                    lambda acc, v: F.when(v["payoutAmount"].isNull(), acc)
                    .otherwise(F.coalesce(acc, F.lit(0.0)) + v["payoutAmount"])).alias("_s"))
    w = Window.partitionBy(*DAY_KEY)
    enriched = rec.withColumns({
        "enrollmentReason": F.max("_r").over(w)["enrollmentReason"],
        "enrollmentChannel": F.max("_c").over(w)["enrollmentChannel"],
        "investmentobjectiveiexists": F.sum(F.coalesce("_n", F.lit(0))).over(w) > 0,
        "sumpayoutamount": F.sum("_s").over(w),
    })
    return _finish(enriched)


def participant_extract_reference(participants: DataFrame, tier: str = "ma", objective: str = "I") -> DataFrame:
    """The extract with enrollment and payout exactly as the original job computed them."""
    c = F.size(F.filter(F.map_values("accounts"), lambda v: v["investmentObjective"] == F.lit(objective)))
    rec = participants.select(
        "datenum", *[col.alias(n) for n, col in flat_columns().items()],
        F.when(c > 0, c * _payout_total("accounts")).alias("_cs"), c.alias("_c"))
    w = Window.partitionBy(*DAY_KEY)
    enriched = rec.withColumns({
        "investmentobjectiveiexists": F.sum("_c").over(w) > 0,
        "sumpayoutamount": F.sum("_cs").over(w),
    })
    enrollment = latest_enrollment_reference(participants, tier)
    joined = enriched.join(enrollment, DAY_KEY, "left")
    return _finish(joined)


def write_extract(extract: DataFrame, path: str) -> None:
    """CSV with header, one folder per ``datenum=<d>/recordkeeperid=<rk>/``, all columns after datenum in order."""
    with session.case_sensitive_names(extract.sparkSession):
        csv_partitioned_sink(extract.withColumn("recordkeeperid", F.col("recordKeeperId")), path, ["datenum", "recordkeeperid"])


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read written extract folders back; the keeper comes from the files, the day from their folder."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in EXTRACT_COLUMNS)
    rows = spark.read.schema(ddl).options(**CSV_OPTIONS).option("recursiveFileLookup", "true").csv(path)
    return rows.select(F.regexp_extract("_metadata.file_path", "/datenum=([^/]*)/", 1).alias("datenum"), *rows.columns)


def extract_by_day(spark: SparkSession, extract: DataFrame, path: str) -> DataFrame:
    """Write the extract per day and keeper, and report rows written per folder."""
    write_extract(extract, path)
    return read_extract(spark, path).groupBy("datenum", "recordKeeperId").agg(F.count(F.lit(1)).alias("rows_written"))


def scan_keeper_day(spark: SparkSession, root: str, keeper: str, datenum: str, owner_prefix: str | None = None) -> DataFrame:
    """One keeper's documents of one day, from the folder layout, with their key and time."""
    docs = partition_scan(spark, root, keeper, datenum, owner_prefix, schema=PARTICIPANT_DOCUMENT)
    return docs.select("userId", "recordKeeperId", "planOwnerId", F.lit(datenum).alias("datenum"), "lastUpdated")


def _written_once(spark: SparkSession, extract: DataFrame, folder: str) -> DataFrame:
    """``extract`` as a table in ``folder``, so that the CSV files and the caller share one computation."""
    extract.write.parquet(folder)
    return spark.read.parquet(folder)


def participant_extract_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the extract per day and keeper and return its rows."""
    work = session.work_dir(spark, "participant_extract")
    extract = _written_once(spark, participant_extract(participants_table(spark, tables_dir)), f"{work}/rows")
    write_extract(extract, output or f"{work}/csv")
    return extract


def participant_extract_reference_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the source-faithful extract, one CSV folder per day, and return its rows."""
    work = session.work_dir(spark, "participant_extract_reference")
    extract = _written_once(spark, participant_extract_reference(participants_table(spark, tables_dir)), f"{work}/rows")
    csv_partitioned_sink(extract, output or f"{work}/csv", ["datenum"])
    return extract


def participant_extract_by_day_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    extract = participant_extract(participants_table(spark, tables_dir))
    return extract_by_day(spark, extract, output or session.work_dir(spark, "participant_extract_by_day"))


# --- SQL statements of the same results, over tables named as in the lake ------------------

def _extract_sql(enrollment_sql: str, payout_sql: str) -> str:
    dec = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
    num_json = "(CASE WHEN json_valid(initContribPct) THEN json_type(initContribPct, '$.double') END)"
    cs = "stoplightData.companyStockStoplightData"
    cols = {n: f"p.{n}" for n in _SCALARS}
    cols.update({n: f"p.stoplightData.{n}" for n in _STOPLIGHTS})
    cols.update({
        "personalizationlistempty": "coalesce(len(p.personalizationData) = 0, true)",
        "outsideaccountholdingslistempty": "coalesce(len(p.stoplightData.outsideAccountHoldings) = 0, true)",
        "initContribPct": (f"CASE WHEN regexp_matches(initContribPct, {dec}) THEN TRY_CAST(initContribPct AS DOUBLE) "
                           f"WHEN {num_json} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
                           "THEN CAST(json_extract(initContribPct, '$.double') AS DOUBLE) END"),
        "unrestrictedCompanyStockPercent": (f"coalesce(CASE WHEN json_valid({cs}) THEN "
                                            f"json_extract_string({cs}, '$.unrestrictedCompanyStockPercent') END, {cs})"),
        "json_lastUpdated": "p.lastUpdated",
        "stoplightDatalastUpdated": "p.stoplightData.lastUpdated",
        "stoplightDatastoplightLastUpdated": "p.stoplightData.stoplightLastUpdated",
        "enrollmentReason": "e.enrollmentReason",
        "enrollmentChannel": "e.enrollmentChannel",
        "investmentobjectiveiexists": "coalesce(i.investmentobjectiveiexists, false)",
        "sumpayoutamount": "i.sumpayoutamount",
    })
    select = ",\n       ".join(["p.datenum"] + [f"CAST({cols[n]} AS {t.upper()}) AS {n}" for n, t in EXTRACT_COLUMNS])
    on_e = " AND ".join(f"e.{k} = p.{k}" for k in DAY_KEY)
    on_i = " AND ".join(f"i.{k} = p.{k}" for k in DAY_KEY)
    return (f"SELECT DISTINCT {select}\nFROM participants p\n"
            f"LEFT JOIN ({enrollment_sql}) e ON {on_e}\n"
            f"LEFT JOIN ({payout_sql}) i ON {on_i}\n")


#: The per-participant extract.
PARTICIPANT_EXTRACT_SQL = _extract_sql(LATEST_ENROLLMENT_SQL, INCOME_PAYOUT_SQL)

#: The source-faithful extract.
PARTICIPANT_EXTRACT_REFERENCE_SQL = _extract_sql(LATEST_ENROLLMENT_REFERENCE_SQL, INCOME_PAYOUT_REFERENCE_SQL)

#: Rows written per day and keeper folder.
PARTICIPANT_EXTRACT_BY_DAY_SQL = ("SELECT datenum, recordKeeperId, count(*) AS rows_written FROM ("
                                  + PARTICIPANT_EXTRACT_SQL + ") x GROUP BY ALL")


# --- the two readings side by side -------------------------------------------------------------

COMPARED = ["reason", "channel", "payout"]
#: Payouts closer than this share of the larger one are equal: sums of the same numbers differ by rounding.
TOLERANCE = 1e-6


def extract_reading_differences(participants: DataFrame) -> DataFrame:
    """Participants and days for which enrollment or payout differ between the two readings.

    The four results have at most one row per key and day, so one aggregate over their union
    lines them up, null key parts and one-sided keys included.
    """
    def result(rows: DataFrame, **columns: str) -> DataFrame:
        return rows.select(*DAY_KEY, *[F.col(c).alias(name) for name, c in columns.items()])

    parts = [
        result(latest_enrollment(participants), reason="enrollmentReason", channel="enrollmentChannel"),
        result(latest_enrollment_reference(participants), reason_reference="enrollmentReason", channel_reference="enrollmentChannel"),
        result(income_payout(participants), payout="sumpayoutamount"),
        result(income_payout_reference(participants), payout_reference="sumpayoutamount"),
    ]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    values = [name + reading for name in COMPARED for reading in ("", "_reference")]
    a, b = F.col("payout"), F.col("payout_reference")
    apart = F.coalesce(F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b)), a.isNull() != b.isNull())
    texts = [~F.col(name).eqNullSafe(F.col(f"{name}_reference")) for name in ("reason", "channel")]
    return (union.groupBy(*DAY_KEY).agg(*[F.max(v).alias(v) for v in values]).where(texts[0] | texts[1] | apart)
                 .select("userId", "planOwnerId", "recordKeeperId", "datenum", *values))


def extract_reading_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_reading_differences(participants_table(spark, tables_dir))


#: Keys and days whose enrollment or payout differ between the readings.
EXTRACT_READING_DIFFERENCES_SQL = f"""
WITH u AS (
  SELECT userId, planOwnerId, recordKeeperId, datenum, enrollmentReason AS reason, NULL AS reason_reference,
         enrollmentChannel AS channel, NULL AS channel_reference, NULL::DOUBLE AS payout, NULL::DOUBLE AS payout_reference FROM ({LATEST_ENROLLMENT_SQL}) a
  UNION ALL SELECT userId, planOwnerId, recordKeeperId, datenum, NULL, enrollmentReason, NULL, enrollmentChannel, NULL, NULL FROM ({LATEST_ENROLLMENT_REFERENCE_SQL}) b
  UNION ALL SELECT userId, planOwnerId, recordKeeperId, datenum, NULL, NULL, NULL, NULL, sumpayoutamount, NULL FROM ({INCOME_PAYOUT_SQL}) c
  UNION ALL SELECT userId, planOwnerId, recordKeeperId, datenum, NULL, NULL, NULL, NULL, NULL, sumpayoutamount FROM ({INCOME_PAYOUT_REFERENCE_SQL}) d),
g AS (SELECT userId, planOwnerId, recordKeeperId, datenum, max(reason) AS reason, max(reason_reference) AS reason_reference,
             max(channel) AS channel, max(channel_reference) AS channel_reference, max(payout) AS payout, max(payout_reference) AS payout_reference
      FROM u GROUP BY ALL)
SELECT * FROM g WHERE reason IS DISTINCT FROM reason_reference OR channel IS DISTINCT FROM channel_reference
   OR (payout IS NULL) <> (payout_reference IS NULL) OR abs(payout - payout_reference) > 1e-6 * greatest(payout, payout_reference)
"""
