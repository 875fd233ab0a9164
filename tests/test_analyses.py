"""Analyses without a SQL statement: brute-force checks, laws and plan checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from deployscope.operators import derive as D
from deployscope.plans import analysis, elt, metrics, pipeline, reviews, star, team
from deployscope.plans.star import load_wide
from deployscope.sources.tables import read_table


@pytest.fixture(scope="module")
def wide_pd(spark, sf_mid):
    return load_wide(spark, sf_mid).toPandas()


def interp(values, q):
    return float(np.quantile(np.asarray(values, dtype=float), q, method="linear"))


def test_review_time_distribution(spark, sf_mid, wide_pd):
    got = analysis.review_time_distribution(spark, sf_mid).toPandas()
    w = wide_pd.dropna(subset=["pr_review_time_minutes"])
    assert len(got) == w.groupby(["scenario", "seniority_level", "uses_ai_tools"], dropna=False).ngroups
    for r in got.itertuples():
        sel = (w.scenario == r.scenario) & (
            w.seniority_level.isna() if r.seniority_level is None else w.seniority_level == r.seniority_level)
        sel &= w.uses_ai_tools.isna() if pd.isna(r.uses_ai_tools) else w.uses_ai_tools == r.uses_ai_tools
        v = w[sel].pr_review_time_minutes.astype(float)
        q1, med, q3 = interp(v, 0.25), interp(v, 0.5), interp(v, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.n == len(v) and np.isclose(r.q1, q1) and np.isclose(r.median, med) and np.isclose(r.q3, q3)
        assert r.lower_whisker == v[v >= lo].min() and r.upper_whisker == v[v <= hi].max()
        assert r.n_outliers == ((v < lo) | (v > hi)).sum()


def test_availability_merges_overlaps_and_splits_months(spark):
    # Made-up production failures in one repository: two overlapping outages and one
    # crossing the end of January.
    rows = [
        (1, dt.datetime(2024, 1, 10, 10, 0), 60), (2, dt.datetime(2024, 1, 10, 10, 30), 60),
        (3, dt.datetime(2024, 1, 31, 23, 30), 90), (4, dt.datetime(2024, 3, 5, 8, 0), None),
    ]
    facts = spark.createDataFrame(
        [(i, ts, rec, True, "rolled_back", "production", 7, "a") for i, ts, rec in rows],
        "deploy_id long, timestamp_deploy timestamp_ntz, recovery_time_minutes int, is_rollback boolean, "
        "deploy_status string, environment string, repository_id long, scenario string",
    )
    got = {r.month: r for r in analysis.compute_availability_sla(facts).collect()}
    assert len(got) == 24
    assert got[dt.date(2024, 1, 1)].downtime_minutes == 90 + 30
    assert got[dt.date(2024, 2, 1)].downtime_minutes == 60
    assert got[dt.date(2024, 3, 1)].downtime_minutes == 0
    assert np.isclose(got[dt.date(2024, 2, 1)].availability, 1 - 60 / (29 * 1440))


def test_downtime_union_matches_brute_force(spark):
    # Made-up outages of two repositories: random starts and lengths, many overlapping,
    # some spanning several hours, a day or a month end.
    rng = np.random.default_rng(11)
    base = dt.datetime(2024, 1, 30, 20, 0)
    rows = []
    for key in ("r1", "r2"):
        for _ in range(300):
            start = base + dt.timedelta(seconds=int(rng.integers(0, 5 * 86400)), microseconds=int(rng.integers(0, 10**6)))
            end = start + dt.timedelta(seconds=int(rng.choice([30, 600, 3600, 20000, 100000])))
            rows.append((key, start, end))
    outages = spark.createDataFrame(rows, "k string, start timestamp_ntz, end timestamp_ntz")
    got = {(r.k, r.month): r.downtime_minutes for r in analysis.merged_downtime_by_month(outages, ["k"]).collect()}

    want: dict = {}
    for key in ("r1", "r2"):
        merged: list = []
        for s0, e0 in sorted((s, e) for k, s, e in rows if k == key):
            if merged and s0 <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e0)
            else:
                merged.append([s0, e0])
        for s0, e0 in merged:
            cut = dt.datetime(2024, 2, 1)
            for a, b in ((s0, min(e0, cut)), (max(s0, cut), e0)):
                if b > a:
                    m = dt.date(a.year, a.month, 1)
                    want[(key, m)] = want.get((key, m), 0) + (b - a) // dt.timedelta(microseconds=1)
    want = {k: us / 60_000_000.0 for k, us in want.items()}
    assert got == want


def test_period_over_period_is_gap_free(spark, sf_mid):
    got = analysis.kpi_period_over_period(spark, sf_mid).toPandas()
    scenarios = read_table(spark, sf_mid, "deploy_facts").select("scenario").distinct().count()
    assert len(got) == scenarios * 24 * 4
    for (_, _), g in got.groupby(["scenario", "metric"]):
        g = g.sort_values("month")
        assert g.previous.iloc[0] is None or pd.isna(g.previous.iloc[0])
        assert np.allclose(g.previous.iloc[1:].astype(float), g.value.iloc[:-1].astype(float), equal_nan=True)


def test_time_grains_cover_every_deploy(spark, sf_mid):
    got = analysis.metrics_by_time_grain(spark, sf_mid).groupBy("scenario", "grain").agg(F.sum("n_deploys").alias("n"))
    prod = star.production_deploys(read_table(spark, sf_mid, "deploy_facts")).groupBy("scenario").count()
    want = {r.scenario: r["count"] for r in prod.collect()}
    assert all(r.n == want[r.scenario] for r in got.collect())


def test_search_ignores_the_case_of_the_text(spark, sf_mid):
    wide = load_wide(spark, sf_mid)
    a = analysis.compute_pull_request_search(wide, "b", "cache", (10, 500), (60, 1440)).collect()
    b = analysis.compute_pull_request_search(wide, "b", "CaChE", (10, 500), (60, 1440)).collect()
    assert a == b and [r.position for r in a] == list(range(21, 21 + len(a)))


@pytest.mark.parametrize("sort, descending", [("timestamp_deploy", True), ("lines_added", True), ("repo_name", False)])
def test_search_pages_follow_the_chosen_order(spark, sf_mid, sort, descending):
    wide = load_wide(spark, sf_mid)
    pages = [analysis.compute_pull_request_search(wide, "b", "a", (10, 500), (60, 1440), p, 15, sort, descending).collect() for p in (1, 2)]
    all_ = [r for r in wide.filter("scenario = 'b' AND lines_added BETWEEN 10 AND 500 AND pr_review_time_minutes BETWEEN 60 AND 1440").collect()
            if "a" in (r.pr_title or "").lower()]
    want = sorted(sorted(all_, key=lambda r: r.deploy_id), key=lambda r: r[sort], reverse=descending)[:30]
    assert len(want) == 30 and [r.deploy_id for p in pages for r in p] == [r.deploy_id for r in want]
    assert [r.position for p in pages for r in p] == list(range(1, 31))


def test_quantile_sketch_rank_error(spark, sf_mid):
    got = elt.lead_time_quantiles_approx(spark, sf_mid).collect()
    facts = star.production_deploys(read_table(spark, sf_mid, "deploy_facts")).toPandas()
    facts["period"] = np.where(facts.timestamp_deploy < pd.Timestamp("2025-03-01"), "pre", "post")
    for r in got:
        v = facts[(facts.scenario == r.scenario) & (facts.period == r.period)].lead_time_minutes.dropna()
        assert r.n_deploys == len(v)
        for q, x in ((0.5, r.approx_median_min), (0.95, r.approx_p95_min)):
            assert (v < x).mean() <= q + 0.01 and (v <= x).mean() >= q - 0.01


def test_distinct_author_sketch(spark, sf_mid):
    commits = read_table(spark, sf_mid, "commits")
    got = D.active_contributors_approx(commits).toPandas()
    c = commits.toPandas()
    c["month"] = c.committed_at.dt.to_period("M").dt.start_time.dt.date
    exact = c.groupby(["repository_id", "month"]).author_id.nunique()
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact[(r.repository_id, r.month)]
        assert r.approx_authors == e if e < 100 else abs(r.approx_authors - e) <= 0.05 * e


def test_adoption_verdict_finds_the_toxic_scenario(spark, sf_mid):
    got = analysis.adoption_verdict(spark, sf_mid).toPandas()
    b = got[got.scenario == "b"]
    assert (b.verdict_profile == "toxic").mean() >= 0.5


def test_metrics_report_run_counts_every_pair(spark, sf_mid):
    got = pipeline.metrics_report_run(spark, sf_mid).collect()
    scenarios = read_table(spark, sf_mid, "deploy_facts").select("scenario").distinct().count()
    assert len(got) == scenarios * 6
    lt = {r.scenario: r.n_rows for r in got if r.query_name == "lead_time"}
    direct = metrics.lead_time(spark, sf_mid).groupBy("scenario").count().collect()
    assert lt == {r.scenario: r["count"] for r in direct}


PLAN_QUERIES = [
    metrics.deployment_frequency, metrics.balance_score, analysis.availability_sla,
    elt.derive_recovery_time, elt.derive_ai_share, analysis.review_time_distribution,
]


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=lambda q: q.__name__)
def test_plans_stay_in_the_jvm(spark, sf_small, query):
    plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = metrics.change_failure_rate(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<deploy_id:bigint," in plan or "deploy_id" in plan
    assert "pr_title" not in plan and "change_fail_rate" not in plan
    assert "PushedFilters: [IsNotNull(environment), EqualTo(environment,production)]" in plan


@pytest.mark.parametrize("query", [
    elt.link_pulls_to_issues, elt.derive_review_metrics, elt.lead_time_breakdown, team.review_load_per_reviewer, team.reviewer_turnaround,
    team.issue_cycle_time, team.sprint_carryover, team.engineer_ai_usage_vs_speed, reviews.review_loop_flow, reviews.ai_time_balance,
], ids=lambda q: q.__name__)
def test_long_texts_stay_unread(spark, sf_small, query):
    plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and not any(f"{text}#" in line for line in scans for text in ("title", "summary", "body", "message"))


def test_each_table_is_scanned_once_for_its_relationships(spark, sf_small):
    plan = pipeline.quality_relationships(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 9
