"""Web analytics over delivered pageview rows.

Pageview rows arrive repeated (a file read twice) and re-delivered (a later sync carries
the same event again).  Every report here counts each ``event_id`` once.  Deduplication
is a hash aggregate on ``event_id`` whose partial phase combines copies before the
shuffle; per-user and per-session aggregates then run as two-phase hash aggregates, so
one very active user or session is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt import session
from silt.functions.dates import utc_date, week_start
from silt.functions.paths import sync_number
from silt.functions.text import normalize_path, referrer_host, strip_ws
from silt.operators.relational import top_k_per_group
from silt.plans.syncs import sync_classification, with_sync_id
from silt.tables import read_table

# --- SQL statements of the same results, over tables named as in the lake -------------

_NORM_PATH_SQL = ("(CASE WHEN length({s}) > 1 AND ends_with({s}, '/') THEN left({s}, length({s}) - 1) ELSE {s} END)")


def _norm_path_sql(col: str) -> str:
    s = f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    return _NORM_PATH_SQL.format(s=s)


_EVENTS_SQL = "(SELECT DISTINCT ON (event_id) * FROM pageviews)"

#: One row per event with the sync that delivered it first.
PAGEVIEW_DEDUP_SQL = r"""
WITH m AS (SELECT regexp_replace(regexp_replace(manifest_key, '^manifests/', ''), '\.json$', '') AS sync_id,
                  modified_at AS mt FROM sync_manifests),
pv AS (SELECT p.*, m.mt, TRY_CAST(regexp_extract(p.sync_id, '^sync_([0-9]+)$', 1) AS BIGINT) AS num
       FROM pageviews p LEFT JOIN m USING (sync_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY mt ASC NULLS LAST, num ASC NULLS LAST, sync_id) AS rn,
                  count(*) OVER (PARTITION BY event_id) AS copies FROM pv)
SELECT event_id, user_id, session_id, time, path, sync_id AS first_sync_id, copies FROM ranked WHERE rn = 1
"""

#: Daily events and users per application of the first delivering sync.
PAGEVIEWS_DAILY_BY_APP_SQL = r"""
WITH d AS (""" + PAGEVIEW_DEDUP_SQL + r"""),
c AS (SELECT regexp_replace(regexp_replace(manifest_key, '^manifests/', ''), '\.json$', '') AS sync_id,
             CASE WHEN p = 39 AND u = 9 THEN 'fpt' WHEN p = 33 AND u = 13 THEN 'main' WHEN p = 33 AND u = 6 THEN 'lpw' END AS application
      FROM (SELECT manifest_key, len(list_filter(tables, lambda t: t.name = 'pageviews')[1].columns) AS p,
                   len(list_filter(tables, lambda t: t.name = 'users')[1].columns) AS u FROM sync_manifests))
SELECT c.application, CAST(timezone('UTC', d.time) AS DATE) AS date, count(*) AS events, count(DISTINCT d.user_id) AS users
FROM d LEFT JOIN c ON c.sync_id = d.first_sync_id
GROUP BY 1, 2
"""

#: One row per session.
SESSION_SUMMARY_SQL = f"""
SELECT session_id, any_value(user_id) AS user_id, min(time) AS start_time, max(time) AS end_time,
       count(*) AS pageviews, count(DISTINCT path) AS distinct_paths,
       arg_min(path, (epoch_us(time), event_id)) AS landing_path
FROM {_EVENTS_SQL} e GROUP BY session_id
"""

#: Activity profile per user.
USER_ACTIVITY_SQL = f"""
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen, count(*) AS events,
       count(DISTINCT CAST(timezone('UTC', time) AS DATE)) AS active_days, count(DISTINCT session_id) AS sessions
FROM {_EVENTS_SQL} e GROUP BY user_id
"""

#: Ten most viewed normalized paths per normalized domain.
TOP_PAGES_SQL = f"""
WITH e AS (SELECT lower(regexp_replace(domain, '^\\s+|\\s+$', '', 'g')) AS domain, {_norm_path_sql('path')} AS path
           FROM {_EVENTS_SQL} x),
c AS (SELECT domain, path, count(*) AS events FROM e GROUP BY 1, 2),
r AS (SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY events DESC, path ASC) AS INTEGER) AS rank, path, events FROM c)
SELECT domain, rank, path, events FROM r WHERE rank <= 10
"""

#: Events and users per referring host.
REFERRER_DOMAINS_SQL = f"""
SELECT CASE WHEN referrer IS NULL OR regexp_extract(referrer, '://([^/?#]*)', 1) = '' THEN '(direct)'
            ELSE lower(regexp_extract(referrer, '://([^/?#]*)', 1)) END AS referrer_host,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM {_EVENTS_SQL} e GROUP BY 1
"""

#: Consecutive page pairs within sessions.
PAGE_TRANSITIONS_SQL = f"""
WITH o AS (SELECT path AS from_path, lead(path) OVER (PARTITION BY session_id ORDER BY time, event_id) AS to_path,
                  lead(event_id) OVER (PARTITION BY session_id ORDER BY time, event_id) AS nxt
           FROM {_EVENTS_SQL} e)
SELECT from_path, to_path, count(*) AS transitions FROM o WHERE nxt IS NOT NULL GROUP BY 1, 2
"""

#: The most frequent next page of each page, ties to the smallest text.
TOP_TRANSITIONS_SQL = f"""
SELECT from_path, to_path, transitions FROM ({PAGE_TRANSITIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY from_path ORDER BY transitions DESC, to_path) = 1
"""

#: Sessions reaching the savings page, and going on to the increase page after it.
SAVINGS_FUNNEL_SQL = f"""
WITH e AS (SELECT event_id, session_id, time, {_norm_path_sql('path')} AS p FROM {_EVENTS_SQL} x),
s AS (SELECT session_id, CAST(timezone('UTC', min(time)) AS DATE) AS date, bool_or(p = '/savings') AS saw FROM e GROUP BY 1),
inc AS (SELECT DISTINCT i.session_id FROM e i JOIN e v ON i.session_id = v.session_id
        WHERE i.p = '/savings/increase' AND v.p = '/savings'
          AND (i.time > v.time OR (i.time = v.time AND i.event_id > v.event_id)))
SELECT date, count(*) AS sessions, count(*) FILTER (WHERE saw) AS saw_savings,
       count(*) FILTER (WHERE s.session_id IN (SELECT session_id FROM inc)) AS increased
FROM s GROUP BY date
"""

#: Monthly active users and events per plan owner.
OWNER_MONTHLY_ACTIVITY_SQL = f"""
WITH e AS (SELECT plan_owner_id, CAST(date_trunc('month', CAST(timezone('UTC', time) AS DATE)) AS DATE) AS month,
                  user_id, event_id
           FROM pageviews x WHERE plan_owner_id IS NOT NULL)
SELECT e.plan_owner_id, month, any_value(regexp_replace(o.owner_name, '^\\s+|\\s+$', '', 'g')) AS owner_name,
       count(DISTINCT user_id) AS active_users, count(DISTINCT event_id) AS events
FROM e LEFT JOIN plan_owners o ON o.plan_owner_id = e.plan_owner_id
GROUP BY 1, 2
"""

#: Weekly cohort retention.
WEEKLY_RETENTION_SQL = """
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(timezone('UTC', time) AS DATE)) AS DATE) AS week FROM pageviews),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(sz.cohort_size) AS cohort_size
FROM uw JOIN c USING (user_id) JOIN sz USING (cohort_week)
GROUP BY 1, 2
"""


# --- operators ------------------------------------------------------------------------

def distinct_events(pageviews: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``event_id`` with the given content columns (equal across copies)."""
    keep = ["event_id"] + [c for c in cols if c != "event_id"]
    return pageviews.select(*keep).dropDuplicates(["event_id"])


def pageview_dedup(pageviews: DataFrame, manifests: DataFrame) -> DataFrame:
    """One row per event, attributed to the delivering sync with the earliest manifest.

    Syncs without a manifest come last; ties go to the smaller sync number.  The
    manifest side has one row per sync and is joined before the event aggregate.
    """
    m = with_sync_id(manifests).select("sync_id", F.col("modified_at").alias("_mt"))
    pv = pageviews.select("event_id", "user_id", "session_id", "time", "path", "sync_id").join(m, "sync_id", "left")
    order = F.struct(F.col("_mt").isNull(), F.col("_mt"), sync_number("sync_id").isNull(),
                     sync_number("sync_id"), F.col("sync_id"))
    return pv.groupBy("event_id").agg(
        F.first("user_id").alias("user_id"), F.first("session_id").alias("session_id"),
        F.first("time").alias("time"), F.first("path").alias("path"),
        F.min_by("sync_id", order).alias("first_sync_id"), F.count(F.lit(1)).alias("copies"))


def pageviews_daily_by_app(pageviews: DataFrame, manifests: DataFrame) -> DataFrame:
    """Daily distinct events and users per application of each event's first sync."""
    d = pageview_dedup(pageviews, manifests).select("event_id", "user_id", "time", "first_sync_id")
    apps = sync_classification(manifests).select(F.col("sync_id").alias("first_sync_id"), "application")
    j = d.join(apps, "first_sync_id", "left")
    return j.groupBy("application", utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))


def session_summary(pageviews: DataFrame) -> DataFrame:
    """User, start, end, pageviews, distinct paths and landing path per session."""
    e = distinct_events(pageviews, ["user_id", "session_id", "time", "path"])
    return e.groupBy("session_id").agg(
        F.first("user_id").alias("user_id"), F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("pageviews"), F.countDistinct("path").alias("distinct_paths"),
        F.min_by("path", F.struct("time", "event_id")).alias("landing_path"))


def user_activity(pageviews: DataFrame) -> DataFrame:
    """First and last seen, events, active days and sessions per user."""
    e = distinct_events(pageviews, ["user_id", "session_id", "time"])
    return e.groupBy("user_id").agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"), F.count(F.lit(1)).alias("events"),
        F.countDistinct(utc_date("time")).alias("active_days"), F.countDistinct("session_id").alias("sessions"))


def top_pages(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed normalized paths per normalized domain."""
    e = distinct_events(pageviews, ["domain", "path"]).select(
        F.lower(strip_ws("domain")).alias("domain"), normalize_path("path").alias("path"))
    counts = e.groupBy("domain", "path").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_k_per_group(counts, ["domain"], [F.col("events").desc(), F.col("path").asc()], k)
    return ranked.select("domain", "rank", "path", "events")


def referrer_domains(pageviews: DataFrame) -> DataFrame:
    """Events and users per referring host; direct visits as ``(direct)``."""
    return pageviews.groupBy(referrer_host("referrer").alias("referrer_host")).agg(
        F.countDistinct("event_id").alias("events"), F.countDistinct("user_id").alias("users"))


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Counts of (page, next page) within sessions, ordered by time then event id.

    Events are paired within each hour of a session; each hour's last event is then paired
    with the first of the session's next hour.  A session of any length so is spread over
    many tasks, and only one row an hour meets in one.
    """
    e = distinct_events(pageviews, ["session_id", "time", "path"]).withColumn("hour", F.floor(F.unix_seconds("time") / 3600))
    in_hour = Window.partitionBy("session_id", "hour").orderBy("time", "event_id")
    pairs = e.select(F.col("path").alias("from_path"), F.lead("path").over(in_hour).alias("to_path"),
                     F.lead("event_id").over(in_hour).alias("_next"))
    event = F.struct("time", "event_id")
    hours = e.groupBy("session_id", "hour").agg(
        F.min_by(F.struct("path"), event).alias("first"), F.max_by("path", event).alias("from_path"))
    by_hour = Window.partitionBy("session_id").orderBy("hour")
    between = hours.select("from_path", F.lead("first").over(by_hour).alias("next"))
    counted = [pairs.where(F.col("_next").isNotNull()).select("from_path", "to_path"),
               between.where(F.col("next").isNotNull()).select("from_path", F.col("next.path").alias("to_path"))]
    counted = [c.groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("n")) for c in counted]
    return counted[0].unionByName(counted[1]).groupBy("from_path", "to_path").agg(F.sum("n").alias("transitions"))


def top_transitions(pageviews: DataFrame) -> DataFrame:
    """The page that most often follows each page within a session; of equals the smallest text."""
    best = F.min(F.struct((-F.col("transitions")).alias("fewer"), "to_path"))
    return (page_transitions(pageviews).groupBy("from_path").agg(best.alias("best"))
            .select("from_path", "best.to_path", (-F.col("best.fewer")).alias("transitions")))


def savings_funnel(pageviews: DataFrame, savings: str = "/savings", increase: str = "/savings/increase") -> DataFrame:
    """Daily sessions, those viewing the savings page, and those reaching the increase page
    after a savings view.

    "After" compares (time, event_id) pairs, so one session-level aggregate suffices:
    the session converts when its latest increase view follows its earliest savings view.
    """
    e = distinct_events(pageviews, ["session_id", "time", "path"]).withColumn("p", normalize_path("path"))
    stamp = F.struct("time", "event_id")
    s = e.groupBy("session_id").agg(
        F.min("time").alias("start"),
        F.min(F.when(F.col("p") == savings, stamp)).alias("first_savings"),
        F.max(F.when(F.col("p") == increase, stamp)).alias("last_increase"))
    converted = F.col("first_savings").isNotNull() & (F.col("last_increase") > F.col("first_savings"))
    return s.groupBy(utc_date("start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("first_savings").isNotNull(), 1)).alias("saw_savings"),
        F.count(F.when(converted, 1)).alias("increased"))


def owner_monthly_activity(pageviews: DataFrame, plan_owners: DataFrame) -> DataFrame:
    """Monthly active users and events per plan owner, named from the owner table.

    Rows without an owner are dropped first and ids are counted distinct, so the result
    does not depend on which copy of an event is kept.
    """
    e = pageviews.where(F.col("plan_owner_id").isNotNull()).select(
        "event_id", "user_id", "plan_owner_id", F.trunc(utc_date("time"), "month").alias("month"))
    agg = e.groupBy("plan_owner_id", "month").agg(
        F.countDistinct("user_id").alias("active_users"), F.countDistinct("event_id").alias("events"))
    owners = plan_owners.select("plan_owner_id", strip_ws("owner_name").alias("owner_name"))
    return agg.join(owners, "plan_owner_id", "left").select(
        "plan_owner_id", "month", "owner_name", "active_users", "events")


def weekly_retention(pageviews: DataFrame) -> DataFrame:
    """Users of each first-seen week active k weeks later, with the cohort's size.

    Rows shrink to distinct (user, week) pairs first; the per-user cohort join then
    carries at most one row per user and week.
    """
    uw = pageviews.select("user_id", week_start(utc_date("time")).alias("week")).distinct()
    cohort = uw.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    j = uw.join(cohort, "user_id")
    active = j.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")).agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week")


# --- jobs -----------------------------------------------------------------------------

def _pv(spark, d):
    return read_table(spark, d, "pageviews")


def pageview_dedup_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated events as a Parquet table and return it."""
    out = pageview_dedup(_pv(spark, tables_dir), read_table(spark, tables_dir, "sync_manifests"))
    output = output or session.work_dir(spark, "pageview_dedup")
    out.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def pageviews_daily_by_app_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pageviews_daily_by_app(_pv(spark, tables_dir), read_table(spark, tables_dir, "sync_manifests"))


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_summary(_pv(spark, tables_dir))


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity(_pv(spark, tables_dir))


def top_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pages(_pv(spark, tables_dir))


def referrer_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrer_domains(_pv(spark, tables_dir))


def page_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_transitions(_pv(spark, tables_dir))


def top_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_transitions(_pv(spark, tables_dir))


def savings_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return savings_funnel(_pv(spark, tables_dir))


def owner_monthly_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_monthly_activity(_pv(spark, tables_dir), read_table(spark, tables_dir, "plan_owners"))


def weekly_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_retention(_pv(spark, tables_dir))
