"""Participant documents: enrichment, current state, history and validation.

A participant document arrives once per delivery day (``datenum``) per record keeper and
plan owner.  The key is (userId, planOwnerId, recordKeeperId); a null key part is a value
of its own when grouping.  Every aggregate here is keyed by participant (or coarser), so
the plan owner that holds a quarter of all rows is spread over many participant groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt import session
from silt.functions.dates import floor_bucket
from silt.functions.json import resolve_choice
from silt.functions.text import strip_ws
from silt.operators.nested import conform_to_schema, explode_field, unpivot_keyed_struct
from silt.operators.relational import latest_per_key
from silt.sources.files import read_version, write_version
from silt.sources.schemas import PARTICIPANT_KEY, PARTICIPANT_ROW, STOPLIGHT_FIELDS
from silt.tables import read_table

KEY = PARTICIPANT_KEY
DAY_KEY = KEY + ["datenum"]

CURRENT_COLUMNS = ["userId", "planOwnerId", "recordKeeperId", "datenum", "lastUpdated", "age",
                   "serviceTier", "userStatus", "salary", "savings"]

_EVENTS = "enrollmentData.enrollmentEvents"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def participants_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered participant rows, conformed to the declared document schema."""
    return conform_to_schema(read_table(spark, tables_dir, "participants"), PARTICIPANT_ROW)


# --- current state and history ----------------------------------------------------------

def current_records(participants: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each key's newest record: greatest datenum, then lastUpdated, then age (null lowest).

    The rule is a total preorder on records, so applying days one at a time in any order
    and keeping the higher-ranked record per key gives the same table.  With ``columns``,
    only these and what ranks records are read and shuffled.
    """
    if columns is not None:
        participants = participants.select(*dict.fromkeys([*KEY, "datenum", "lastUpdated", "age", *columns]))
    return latest_per_key(participants, KEY, [F.col("datenum"), F.col("lastUpdated"), F.col("age")])


def participant_current(participants: DataFrame) -> DataFrame:
    return current_records(participants).select(*CURRENT_COLUMNS)


def merge_current(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert one delivery into a current table by the same ranking."""
    return current_records(current.unionByName(delivery, allowMissingColumns=True))


def participant_tier_history(participants: DataFrame) -> DataFrame:
    """Service-tier validity periods per participant over delivery days.

    A day's tier comes from its latest record (ties: greatest tier).  Consecutive
    delivered days with the same tier form one period; gaps between deliveries neither
    break nor extend it.  The windows run per participant key only.
    """
    daily = participants.groupBy(*KEY, "datenum").agg(
        F.max_by("serviceTier", F.struct("lastUpdated", "serviceTier")).alias("serviceTier"))
    w = Window.partitionBy(*KEY).orderBy("datenum")
    first = F.row_number().over(w) == 1
    changed = ~F.lag("serviceTier").over(w).eqNullSafe(F.col("serviceTier"))
    starts = daily.withColumn("_start", first | changed)
    runs = starts.where("_start").select(*KEY, F.col("datenum").alias("valid_from"), "serviceTier")
    wr = Window.partitionBy(*KEY).orderBy("valid_from")
    return runs.select(*KEY, "valid_from", F.lead("valid_from").over(wr).alias("valid_to"), "serviceTier")


# --- enrollment --------------------------------------------------------------------------

def enrollment_event_rows(participants: DataFrame) -> DataFrame:
    """One row per enrollment event, its four fields kept together, with a 1-based index."""
    return explode_field(participants, _EVENTS, DAY_KEY, position="event_index")


def latest_enrollment(participants: DataFrame, tier: str = "ma") -> DataFrame:
    """Reason and channel of each key's latest qualifying event per day.

    Qualifying events have ``serviceTier`` exactly ``tier``.  Comparing (time, reason)
    and (time, channel) pairs as structs picks the greatest non-null reason and channel
    among the events tied at the latest time (a null time ranks lowest).  One partial
    hash aggregate per key; repeated records do not change a maximum.
    """
    ev = enrollment_event_rows(participants).where(F.col("serviceTier") == tier)
    agg = ev.groupBy(*DAY_KEY).agg(
        F.max(F.struct("lastServiceTierChange", "enrollmentReason")).alias("r"),
        F.max(F.struct("lastServiceTierChange", "enrollmentChannel")).alias("c"))
    return agg.select(*DAY_KEY, F.col("r.enrollmentReason").alias("enrollmentReason"),
                      F.col("c.enrollmentChannel").alias("enrollmentChannel"))


def latest_enrollment_reference(participants: DataFrame, tier: str = "ma") -> DataFrame:
    """Reason and channel as the original extract computed them, without its n^4 rows.

    The extract exploded time, tier, reason and channel separately and ranked times per
    (reason, channel) pair across all participants of a day.  Equivalently: a record
    with some ``tier`` event takes part with T = its latest non-null time and every
    (reason, channel) pair drawn from its events.  For each pair P is the greatest T of
    any participating record of that day holding it.  A record keeps the pairs where
    T = P (or P is null), and a key reports the greatest reason and channel it kept.

    P is a grouped aggregate per (day, pair) joined back on null-safe equality; the pair
    vocabulary is small, so the join side is small, and adaptive execution broadcasts it
    at run time once its measured size is known.
    """
    ev = F.col(_EVENTS)
    rec = (participants
           .where(F.exists(ev, lambda e: e["serviceTier"] == F.lit(tier)))
           .select(*DAY_KEY,
                   F.array_max(F.transform(ev, lambda e: e["lastServiceTierChange"])).alias("T"),
                   F.array_distinct(F.transform(ev, lambda e: e["enrollmentReason"])).alias("rs"),
                   F.array_distinct(F.transform(ev, lambda e: e["enrollmentChannel"])).alias("cs"))
           .distinct())
    pairs = rec.select(*DAY_KEY, "T", F.explode("rs").alias("r"), "cs").select(
        *DAY_KEY, "T", "r", F.explode("cs").alias("c"))
    best = pairs.groupBy("datenum", "r", "c").agg(F.max("T").alias("P"))
    j = pairs.alias("a").join(best.alias("b"), _null_safe_on(pairs, best, ["datenum", "r", "c"]))
    kept = j.where(F.col("b.P").isNull() | (F.col("a.T") == F.col("b.P"))).select(
        *[F.col(f"a.{k}").alias(k) for k in DAY_KEY], F.col("a.r").alias("r"), F.col("a.c").alias("c"))
    return kept.groupBy(*DAY_KEY).agg(F.max("r").alias("enrollmentReason"), F.max("c").alias("enrollmentChannel"))


# --- accounts ------------------------------------------------------------------------------

def account_rows(participants: DataFrame) -> DataFrame:
    """One row per entry of the keyed ``accounts`` object."""
    return unpivot_keyed_struct(participants, "accounts", DAY_KEY, key_name="account_id")


def income_payout(participants: DataFrame, objective: str = "I") -> DataFrame:
    """Keys holding an ``objective`` account per day, with those accounts' total payout."""
    acc = account_rows(participants).where(F.col("investmentObjective") == objective)
    return acc.groupBy(*DAY_KEY).agg(
        F.lit(True).alias("investmentobjectiveiexists"), F.sum("payoutAmount").alias("sumpayoutamount"))


def _payout_total(accounts) -> Column:
    """Sum of non-null payouts over all entries of an accounts map; null when none."""
    return F.aggregate(
        F.map_values(accounts), F.lit(None).cast("double"),
        lambda acc, v: F.when(v["payoutAmount"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + v["payoutAmount"]))


def income_payout_reference(participants: DataFrame, objective: str = "I") -> DataFrame:
    """Flag and total as the original extract computed them, without its k^2 rows.

    Exploding objectives and payouts separately summed, per record, (number of
    ``objective`` accounts) x (payouts of all accounts).  Computed per record with
    higher-order functions, then summed per key and day.
    """
    c = F.size(F.filter(F.map_values("accounts"), lambda v: v["investmentObjective"] == F.lit(objective)))
    rec = participants.select(*DAY_KEY, c.alias("c"), _payout_total("accounts").alias("s")).where(F.col("c") > 0)
    return rec.groupBy(*DAY_KEY).agg(
        F.lit(True).alias("investmentobjectiveiexists"), F.sum(F.col("c") * F.col("s")).alias("sumpayoutamount"))


# --- validation ------------------------------------------------------------------------------

def _row_fingerprint(df: DataFrame) -> Column:
    """All columns as one comparable value; map entries sorted so maps compare as sets."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            cols.append(F.array_sort(F.map_entries(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return F.struct(*cols)


def duplicate_participant_keys(participants: DataFrame) -> DataFrame:
    """Keys delivered more than once on a day, with their number of distinct rows.

    Repeated keys are found from the key columns alone; only their documents are compared.
    """
    repeated = participants.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    documents = participants.select(*DAY_KEY, _row_fingerprint(participants).alias("document")).alias("d")
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"r.{k}")) for k in DAY_KEY]
    found = documents.join(repeated.alias("r"), same).select("d.*", "row_count")
    return found.groupBy(*DAY_KEY, "row_count").agg(F.countDistinct("document").alias("distinct_rows"))


def participant_quality_report(participants: DataFrame, plan_owners: DataFrame) -> DataFrame:
    """Validation counts per delivery day and record keeper."""
    owners = plan_owners.select(F.col("plan_owner_id").alias("planOwnerId"), F.lit(True).alias("_known"))
    p = participants.join(owners, "planOwnerId", "left")
    null_key = F.col("userId").isNull() | F.col("planOwnerId").isNull() | F.col("recordKeeperId").isNull()
    bad_contrib = F.col("initContribPct").isNotNull() & resolve_choice("initContribPct").isNull()
    no_events = F.coalesce(F.size(_EVENTS), F.lit(0)) == 0
    unknown = F.col("planOwnerId").isNotNull() & F.col("_known").isNull()
    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return p.groupBy("datenum", "recordKeeperId").agg(
        F.count(F.lit(1)).alias("row_count"), n(null_key).alias("null_key_rows"),
        n(bad_contrib).alias("bad_contrib_rows"), n(F.col("stoplightData").isNull()).alias("missing_stoplight_rows"),
        n(no_events).alias("no_event_rows"), n(unknown).alias("unknown_owner_rows"))


def owner_keeper_mismatch(participants: DataFrame, plan_owners: DataFrame) -> DataFrame:
    """Records whose record keeper differs from the plan owner table's keeper for the owner."""
    owners = plan_owners.select(F.col("plan_owner_id").alias("planOwnerId"), F.col("record_keeper_id").alias("expected_keeper"))
    j = participants.where(F.col("planOwnerId").isNotNull()).join(owners, "planOwnerId")
    return (j.where(~F.col("recordKeeperId").eqNullSafe(F.col("expected_keeper")))
            .groupBy("planOwnerId", "recordKeeperId", "datenum", "expected_keeper")
            .agg(F.count(F.lit(1)).alias("rows")))


# --- reports over current records --------------------------------------------------------------

def stoplight_summary(current: DataFrame) -> DataFrame:
    """Current participants per plan owner, stoplight measure and colour."""
    entries = F.array(*[F.struct(F.lit(f).alias("stoplight"),
                                 F.lower(strip_ws(F.col("stoplightData")[f])).alias("color"))
                        for f in STOPLIGHT_FIELDS])
    s = current.select("planOwnerId", F.inline(entries))
    return s.groupBy("planOwnerId", "stoplight", "color").agg(F.count(F.lit(1)).alias("participants"))


def savings_by_age_band(current: DataFrame) -> DataFrame:
    """Participants, mean savings rate and share who increased savings per ten-year band."""
    return current.groupBy(floor_bucket("age").alias("age_band")).agg(
        F.count(F.lit(1)).alias("participants"), F.avg("savings").alias("mean_savings"),
        F.avg(F.when(F.col("increasedSavings"), 1.0).otherwise(0.0)).alias("increased_share"))


def plan_owner_report(current: DataFrame, plan_owners: DataFrame) -> DataFrame:
    """Per plan owner (all of them): current participants, mean salary, total payouts."""
    per_owner = current.groupBy("planOwnerId").agg(
        F.count(F.lit(1)).alias("participants"), F.avg("salary").alias("mean_salary"),
        F.sum(_payout_total("accounts")).alias("total_payout"))
    o = plan_owners.select("plan_owner_id", "record_keeper_id", strip_ws("owner_name").alias("owner_name"))
    j = o.join(per_owner, o["plan_owner_id"] == per_owner["planOwnerId"], "left")
    return j.select("plan_owner_id", "record_keeper_id", "owner_name",
                    F.coalesce("participants", F.lit(0)).cast("bigint").alias("participants"),
                    "mean_salary", "total_payout")


def enrollment_channel_mix(participants: DataFrame, tier: str = "ma") -> DataFrame:
    """Distinct managed-account enrollments per month and normalized channel."""
    ev = enrollment_event_rows(participants).where(F.col("serviceTier") == tier).select(
        *KEY, "lastServiceTierChange", "serviceTier", "enrollmentChannel", "enrollmentReason").distinct()
    return ev.groupBy(F.substring("lastServiceTierChange", 1, 7).alias("month"),
                      F.lower(strip_ws("enrollmentChannel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("enrollments"))


def payout_by_objective(current: DataFrame) -> DataFrame:
    """Accounts and payouts of current participants per plan owner and objective."""
    acc = account_rows(current.select(*DAY_KEY, "accounts"))
    return acc.groupBy("planOwnerId", F.upper(strip_ws("investmentObjective")).alias("objective")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("payoutAmount").alias("total_payout"),
        F.avg("payoutAmount").alias("mean_payout"))


def holdings_asset_counts(current: DataFrame) -> DataFrame:
    """How many current participants hold each outside asset."""
    h = current.select(*KEY, F.explode("stoplightData.outsideAccountHoldings.assetId").alias("assetId"))
    return (h.where(F.col("assetId").isNotNull()).distinct()
            .groupBy("assetId").agg(F.count(F.lit(1)).alias("holders")))


# --- jobs ------------------------------------------------------------------------------------------

def participant_current_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge all deliveries into the current table at ``table`` and return its new version.

    Participants of earlier deliveries stay, and an older record never replaces a newer one.
    """
    delivery = participant_current(participants_table(spark, tables_dir))
    table = table or session.work_dir(spark, "participant_current")
    current = read_version(spark, table)
    return write_version(delivery if current is None else merge_current(current, delivery), table)


def participant_tier_history_job(spark, tables_dir):
    return participant_tier_history(participants_table(spark, tables_dir))


def enrollment_event_rows_job(spark, tables_dir):
    return enrollment_event_rows(participants_table(spark, tables_dir))


def account_rows_job(spark, tables_dir):
    return account_rows(participants_table(spark, tables_dir))


def latest_enrollment_job(spark, tables_dir):
    return latest_enrollment(participants_table(spark, tables_dir))


def latest_enrollment_reference_job(spark, tables_dir):
    return latest_enrollment_reference(participants_table(spark, tables_dir))


def income_payout_job(spark, tables_dir):
    return income_payout(participants_table(spark, tables_dir))


def income_payout_reference_job(spark, tables_dir):
    return income_payout_reference(participants_table(spark, tables_dir))


def duplicate_participant_keys_job(spark, tables_dir):
    return duplicate_participant_keys(participants_table(spark, tables_dir))


def participant_quality_report_job(spark, tables_dir):
    return participant_quality_report(participants_table(spark, tables_dir), read_table(spark, tables_dir, "plan_owners"))


def owner_keeper_mismatch_job(spark, tables_dir):
    return owner_keeper_mismatch(participants_table(spark, tables_dir), read_table(spark, tables_dir, "plan_owners"))


def stoplight_summary_job(spark, tables_dir):
    return stoplight_summary(current_records(participants_table(spark, tables_dir), ["stoplightData"]))


def savings_by_age_band_job(spark, tables_dir):
    return savings_by_age_band(current_records(participants_table(spark, tables_dir), ["savings", "increasedSavings"]))


def plan_owner_report_job(spark, tables_dir):
    return plan_owner_report(current_records(participants_table(spark, tables_dir), ["salary", "accounts"]), read_table(spark, tables_dir, "plan_owners"))


def enrollment_channel_mix_job(spark, tables_dir):
    return enrollment_channel_mix(participants_table(spark, tables_dir))


def payout_by_objective_job(spark, tables_dir):
    return payout_by_objective(current_records(participants_table(spark, tables_dir), ["accounts"]))


def holdings_asset_counts_job(spark, tables_dir):
    return holdings_asset_counts(current_records(participants_table(spark, tables_dir), ["stoplightData"]))


# --- SQL statements of the same results, over tables named as in the lake ----------------------

_KEY_SQL = "userId, planOwnerId, recordKeeperId"
_NS_JOIN = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in DAY_KEY)

_CURRENT_CTE = f"""
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}
                         ORDER BY datenum DESC, lastUpdated DESC NULLS LAST, age DESC NULLS LAST) AS rn
                       FROM participants) WHERE rn = 1)"""

#: Current record per key (the ranking has no ties on these columns in practice).
PARTICIPANT_CURRENT_SQL = f"""WITH {_CURRENT_CTE}
SELECT {", ".join(CURRENT_COLUMNS)} FROM cur"""

#: One row per enrollment event.
ENROLLMENT_EVENT_ROWS_SQL = """
SELECT userId, planOwnerId, recordKeeperId, datenum, CAST(i AS INTEGER) AS event_index,
       e.lastServiceTierChange, e.serviceTier, e.enrollmentChannel, e.enrollmentReason
FROM (SELECT *, generate_subscripts(enrollmentData.enrollmentEvents, 1) AS i FROM participants) p,
     LATERAL (SELECT p.enrollmentData.enrollmentEvents[i] AS e)
"""

#: One row per account entry.
ACCOUNT_ROWS_SQL = """
SELECT userId, planOwnerId, recordKeeperId, datenum, a.key AS account_id,
       a.value.investmentObjective AS investmentObjective, a.value.payoutAmount AS payoutAmount
FROM participants, UNNEST(map_entries(accounts)) AS u(a)
"""

_MA_EVENTS = """
ev AS (SELECT userId, planOwnerId, recordKeeperId, datenum, e.*
       FROM participants, UNNEST(enrollmentData.enrollmentEvents) AS u(e) WHERE e.serviceTier = 'ma')"""

#: Latest managed-account enrollment per key and day.
LATEST_ENROLLMENT_SQL = f"""
WITH {_MA_EVENTS},
mx AS (SELECT userId, planOwnerId, recordKeeperId, datenum, max(lastServiceTierChange) AS t FROM ev GROUP BY ALL)
SELECT a.userId, a.planOwnerId, a.recordKeeperId, a.datenum,
       max(a.enrollmentReason) AS enrollmentReason, max(a.enrollmentChannel) AS enrollmentChannel
FROM ev a JOIN mx b ON {_NS_JOIN} AND (b.t IS NULL OR a.lastServiceTierChange = b.t)
GROUP BY ALL
"""

#: Enrollment as the original extract computed it (pairs ranked across participants).
LATEST_ENROLLMENT_REFERENCE_SQL = f"""
WITH rec AS (
  SELECT DISTINCT userId, planOwnerId, recordKeeperId, datenum,
         list_max(list_transform(enrollmentData.enrollmentEvents, lambda e: e.lastServiceTierChange)) AS T,
         enrollmentData.enrollmentEvents AS evs
  FROM participants
  WHERE len(list_filter(enrollmentData.enrollmentEvents, lambda e: e.serviceTier = 'ma')) > 0),
pairs AS (SELECT DISTINCT userId, planOwnerId, recordKeeperId, datenum, T, x.r.enrollmentReason AS r, y.c.enrollmentChannel AS c
          FROM rec, UNNEST(evs) AS x(r), UNNEST(evs) AS y(c)),
ranked AS (SELECT *, max(T) OVER (PARTITION BY datenum, r, c) AS P FROM pairs)
SELECT userId, planOwnerId, recordKeeperId, datenum, max(r) AS enrollmentReason, max(c) AS enrollmentChannel
FROM ranked WHERE P IS NULL OR T = P
GROUP BY ALL
"""

#: Income-objective flag and payout per key and day.
INCOME_PAYOUT_SQL = """
SELECT userId, planOwnerId, recordKeeperId, datenum, true AS investmentobjectiveiexists,
       sum(a.value.payoutAmount) AS sumpayoutamount
FROM participants, UNNEST(map_entries(accounts)) AS u(a)
WHERE a.value.investmentObjective = 'I'
GROUP BY ALL
"""

#: Payout as the original extract computed it: income-account count x all payouts.
INCOME_PAYOUT_REFERENCE_SQL = """
SELECT userId, planOwnerId, recordKeeperId, datenum, true AS investmentobjectiveiexists, sum(c * s) AS sumpayoutamount
FROM (SELECT userId, planOwnerId, recordKeeperId, datenum,
             len(list_filter(map_values(accounts), lambda v: v.investmentObjective = 'I')) AS c,
             list_sum(list_transform(map_values(accounts), lambda v: v.payoutAmount)) AS s
      FROM participants) r
WHERE c > 0
GROUP BY ALL
"""

#: Validation counts per day and record keeper.
PARTICIPANT_QUALITY_REPORT_SQL = r"""
SELECT datenum, recordKeeperId, count(*) AS row_count,
       count(*) FILTER (WHERE userId IS NULL OR planOwnerId IS NULL OR recordKeeperId IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE initContribPct IS NOT NULL AND NOT (
           regexp_matches(initContribPct, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           OR coalesce((CASE WHEN json_valid(initContribPct) THEN json_type(initContribPct, '$.double') END)
                       IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
       )) AS bad_contrib_rows,
       count(*) FILTER (WHERE stoplightData IS NULL) AS missing_stoplight_rows,
       count(*) FILTER (WHERE coalesce(len(enrollmentData.enrollmentEvents), 0) = 0) AS no_event_rows,
       count(*) FILTER (WHERE planOwnerId IS NOT NULL AND planOwnerId NOT IN (SELECT plan_owner_id FROM plan_owners)) AS unknown_owner_rows
FROM participants GROUP BY datenum, recordKeeperId
"""

#: Records whose keeper disagrees with the plan owner table.
OWNER_KEEPER_MISMATCH_SQL = """
SELECT p.planOwnerId, p.recordKeeperId, p.datenum, o.record_keeper_id AS expected_keeper, count(*) AS rows
FROM participants p JOIN plan_owners o ON o.plan_owner_id = p.planOwnerId
WHERE p.recordKeeperId IS DISTINCT FROM o.record_keeper_id
GROUP BY ALL
"""

#: Keys delivered more than once a day, with distinct row counts.
DUPLICATE_PARTICIPANT_KEYS_SQL = """
SELECT userId, planOwnerId, recordKeeperId, datenum, count(*) AS row_count,
       count(DISTINCT (userId, recordKeeperId, planOwnerId, serviceTier, userStatus, programNumber, age, retirementAge,
             salary, initSalary, savings, increasedSavings, currentRiskValue, currentExpectedReturn, marketSigma,
             totalLcfAllocationPct, lastRkClickThroughDate, lastUpdated, initContribPct, personalizationData,
             stoplightData, enrollmentData, list_sort(map_entries(accounts)), datenum)) AS distinct_rows
FROM participants GROUP BY ALL HAVING count(*) > 1
"""

#: Service-tier validity periods.
PARTICIPANT_TIER_HISTORY_SQL = f"""
WITH d AS (SELECT {_KEY_SQL}, datenum,
                  arg_max(serviceTier, (lastUpdated, serviceTier)) AS tier,
                  max(lastUpdated) AS lu FROM participants GROUP BY ALL),
daily AS (SELECT {_KEY_SQL}, datenum,
                 (SELECT max(serviceTier) FROM participants q
                  WHERE q.userId IS NOT DISTINCT FROM d.userId AND q.planOwnerId IS NOT DISTINCT FROM d.planOwnerId
                    AND q.recordKeeperId IS NOT DISTINCT FROM d.recordKeeperId AND q.datenum = d.datenum
                    AND q.lastUpdated IS NOT DISTINCT FROM d.lu) AS tier
          FROM d),
s AS (SELECT *, lag(tier) OVER (PARTITION BY {_KEY_SQL} ORDER BY datenum) AS prev,
             row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY datenum) AS n FROM daily),
runs AS (SELECT {_KEY_SQL}, datenum AS valid_from, tier FROM s WHERE n = 1 OR prev IS DISTINCT FROM tier)
SELECT {_KEY_SQL}, valid_from, lead(valid_from) OVER (PARTITION BY {_KEY_SQL} ORDER BY valid_from) AS valid_to,
       tier AS serviceTier
FROM runs
"""

#: Stoplight colours of current participants.
STOPLIGHT_SUMMARY_SQL = f"""WITH {_CURRENT_CTE},
s AS (SELECT planOwnerId, x.k AS stoplight,
             lower(regexp_replace(x.v, '^\\s+|\\s+$', '', 'g')) AS color
      FROM cur, UNNEST([{", ".join(f"{{'k': '{f}', 'v': stoplightData.{f}}}" for f in STOPLIGHT_FIELDS)}]) AS u(x))
SELECT planOwnerId, stoplight, color, count(*) AS participants FROM s GROUP BY ALL
"""

#: Savings per ten-year age band of current participants.
SAVINGS_BY_AGE_BAND_SQL = f"""WITH {_CURRENT_CTE}
SELECT CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, count(*) AS participants, avg(savings) AS mean_savings,
       avg(CASE WHEN increasedSavings THEN 1.0 ELSE 0.0 END) AS increased_share
FROM cur GROUP BY 1
"""

#: Per plan owner: current participants, mean salary and total payouts.
PLAN_OWNER_REPORT_SQL = f"""WITH {_CURRENT_CTE},
per AS (SELECT planOwnerId, count(*) AS participants, avg(salary) AS mean_salary,
               sum(list_sum(list_transform(map_values(accounts), lambda v: v.payoutAmount))) AS total_payout
        FROM cur GROUP BY 1)
SELECT o.plan_owner_id, o.record_keeper_id, regexp_replace(o.owner_name, '^\\s+|\\s+$', '', 'g') AS owner_name,
       coalesce(per.participants, 0) AS participants, per.mean_salary, per.total_payout
FROM plan_owners o LEFT JOIN per ON per.planOwnerId = o.plan_owner_id
"""

#: Distinct managed-account enrollments per month and channel.
ENROLLMENT_CHANNEL_MIX_SQL = f"""
WITH {_MA_EVENTS},
d AS (SELECT DISTINCT {_KEY_SQL}, lastServiceTierChange, serviceTier, enrollmentChannel, enrollmentReason FROM ev)
SELECT left(lastServiceTierChange, 7) AS month, lower(regexp_replace(enrollmentChannel, '^\\s+|\\s+$', '', 'g')) AS channel,
       count(*) AS enrollments
FROM d GROUP BY 1, 2
"""

#: Accounts and payouts of current participants per owner and objective.
PAYOUT_BY_OBJECTIVE_SQL = f"""WITH {_CURRENT_CTE}
SELECT planOwnerId, upper(regexp_replace(a.value.investmentObjective, '^\\s+|\\s+$', '', 'g')) AS objective,
       count(*) AS accounts, sum(a.value.payoutAmount) AS total_payout, avg(a.value.payoutAmount) AS mean_payout
FROM cur, UNNEST(map_entries(accounts)) AS u(a) GROUP BY 1, 2
"""

#: Holders of each outside asset among current participants.
HOLDINGS_ASSET_COUNTS_SQL = f"""WITH {_CURRENT_CTE},
h AS (SELECT DISTINCT {_KEY_SQL}, x.assetId FROM cur, UNNEST(stoplightData.outsideAccountHoldings) AS u(x)
      WHERE x.assetId IS NOT NULL)
SELECT assetId, count(*) AS holders FROM h GROUP BY 1
"""
