"""Approximate reports within their error bounds, and the model against its baseline."""

import math

from pyspark.sql import functions as F

from silt.plans import approx, model
from silt.plans.participants import current_records, participants_table


def test_daily_users_within_5pct(spark, tdir, duck):
    got = {r.date: r.approx_users for r in approx.approx_daily_users_job(spark, tdir).collect()}
    want = dict(duck.execute("SELECT CAST(timezone('UTC', time) AS DATE), count(DISTINCT user_id) FROM pageviews GROUP BY 1").fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_distinct_participants_within_3pct(spark, tdir, duck):
    got = {r.recordKeeperId: r.approx_participants for r in approx.approx_distinct_participants_job(spark, tdir).collect()}
    want = dict(duck.execute("SELECT recordKeeperId, count(DISTINCT userId) FROM participants GROUP BY 1").fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.03 * want[k] for k in want)


def test_salary_quantile_ranks(spark, tdir):
    cur = current_records(participants_table(spark, tdir)).where(F.col("salary").isNotNull())
    groups = {}
    for r in cur.select("planOwnerId", "salary").collect():
        groups.setdefault(r.planOwnerId, []).append(r.salary)
    for r in approx.approx_salary_quantiles_job(spark, tdir).collect():
        vals = sorted(groups[r.planOwnerId])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_pages_support(spark, tdir, duck):
    got = {(r.domain, r.path): r.approx_events for r in approx.approx_top_pages_job(spark, tdir).collect()}
    from silt.plans.pageviews import _norm_path_sql
    rows = duck.execute(
        "SELECT lower(regexp_replace(domain, '^\\s+|\\s+$', '', 'g')) d, " + _norm_path_sql("path") +
        " p, count(*) FROM (SELECT DISTINCT ON (event_id) * FROM pageviews) GROUP BY 1, 2").fetchall()
    totals = {}
    for d, _, c in rows:
        totals[d] = totals.get(d, 0) + c
    for d, p, c in rows:
        if c >= 0.01 * totals[d]:
            assert (d, p) in got and abs(got[(d, p)] - c) <= 0.001 * totals[d]
        if c < 0.005 * totals[d]:
            assert (d, p) not in got


def test_top_pages_with_few_counters(spark):
    """Far more pages than the sketch tracks: heavy ones are found, light ones are not."""
    sizes = {"/a": 3000, "/b": 400, "/c": 120} | {f"/rare/{k}": 1 for k in range(6480)}
    paths = [path for path, n in sizes.items() for _ in range(n)]
    rows = spark.createDataFrame([(k, "Site.example", path) for k, path in enumerate(paths)], "event_id long, domain string, path string")
    got = {r.path: r.approx_events for r in approx.approx_top_pages(rows.repartition(6), support=0.02, tracked=1000).collect()}
    assert set(got) == {"/a", "/b"}
    assert all(abs(n - sizes[path]) <= 0.0035 * len(paths) for path, n in got.items())


def test_model_beats_age(spark, tdir):
    scores, metrics = model.savings_increase_model(current_records(participants_table(spark, tdir)))
    assert metrics["heldout_auc"] >= metrics["age_auc"] - 0.01
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.count() == current_records(participants_table(spark, tdir)).count()
