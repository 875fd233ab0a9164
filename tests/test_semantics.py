"""Hand-derived expectations on six made-up deploys that pin the metric definitions.

Repository 1 is Payments and critical, repository 2 is Data and low; the AI
cutoff is 2025-03-01. Row 2 is a failure without rollback on the 0.3 band
edge, row 3 sits on the cutoff (a Saturday) and the 0.7 edge, row 5 is a
staging rollback, row 6 a ``partial`` deploy with a null share.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deployscope.plans import metrics
from deployscope.plans.star import wide_frame
from deployscope.sources.csv_io import DEPLOY_FACT_SCHEMA

ROWS = [
    # id, timestamp, repo, environment, status, rollback, lead, recovery, share
    (1, dt.datetime(2025, 2, 27, 10), 1, "production", "success", False, 60, None, 0.0),
    (2, dt.datetime(2025, 2, 28, 18), 1, "production", "failure", False, 120, 30, 0.3),
    (3, dt.datetime(2025, 3, 1, 0), 1, "production", "success", False, 30, None, 0.7),
    (4, dt.datetime(2025, 3, 3, 9), 2, "production", "rolled_back", True, 90, 120, 0.7),
    (5, dt.datetime(2025, 3, 4, 9), 2, "staging", "rolled_back", True, 600, 240, 1.0),
    (6, dt.datetime(2025, 3, 3, 15), 2, "production", "partial", False, 60, None, None),
]


@pytest.fixture(scope="module")
def example(spark):
    full = []
    for i, ts, repo, env, status, rb, lead, rec, share in ROWS:
        time_id = ts.year * 10000 + ts.month * 100 + ts.day
        full.append((i, time_id, repo, 10, ts, lead, 0.1, rec, rb, False, 10, 5, share, 60, 1, 1, 0, status,
                     "ci_cd", env, 100 + i, f"feat: change {i}", "a"))
    facts = spark.createDataFrame(full, DEPLOY_FACT_SCHEMA)
    # The first row repeats as an exact copy; every deploy counts once.
    facts = facts.unionByName(facts.filter("deploy_id = 1"))
    repos = spark.createDataFrame(
        [(1, "pay-api", "Payments", "critical", "high", "tool_a", None, "api", None),
         (2, "data-jobs", "Data", "low", "none", "none", None, "data_job", None)],
        "repository_id long, repo_name string, squad string, criticality_level string, ai_adoption_level string, "
        "ai_tool_used string, tech_stack string, service_type string, adoption_date date",
    )
    engineers = spark.createDataFrame(
        [(10, "Made Up Person", "mperson", "L3", True)],
        "engineer_id long, full_name string, github_username string, seniority_level string, uses_ai_tools boolean",
    )
    return facts, repos, engineers


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_deployment_frequency(example):
    facts, repos, _ = example
    got = rows(metrics.compute_deployment_frequency(facts, repos).drop("scenario"), "squad")
    assert got == [("Data", 2, 0, 0.0, "Low"), ("Payments", 3, 2, 0.5, "High")]


def test_lead_time(example):
    facts, _, _ = example
    got = rows(metrics.compute_lead_time(facts).drop("scenario"), "period")
    assert got == [("post", 3, 1.0, 1.0, 1.45, "High"), ("pre", 2, 1.5, 1.5, 1.95, "High")]


def test_change_failure_rate(example):
    facts, _, _ = example
    got = rows(metrics.compute_change_failure_rate(facts).drop("scenario"), "ai_band")
    assert got == [("high", 2, 1, 50.0, "Low"), ("low", 2, 0, 0.0, "Elite"), ("medium", 1, 1, 100.0, "Low")]


def test_time_to_recovery(example):
    facts, repos, _ = example
    got = rows(metrics.compute_time_to_recovery(facts, repos).drop("scenario"), "criticality_level")
    assert got == [("critical", 1, 30.0, 0.5, 0.5, 0.5, "Elite"), ("low", 2, 180.0, 3.0, 3.0, 4.0, "High")]


def test_balance_score(example):
    facts, _, _ = example
    got = rows(metrics.compute_balance_score(facts).drop("scenario", "_score"), "month_number")
    assert got == [(2025, 2, 0.07, 0.667, 0.5, None), (2025, 3, 0.1, 1.0, 0.667, 0.15)]


def test_dashboard_bands_are_right_closed(example):
    facts, repos, engineers = example
    wide = wide_frame(facts, repos, engineers)
    got = dict((r["deploy_id"], r["ai_band"]) for r in wide.collect())
    assert got == {1: "low", 2: "low", 3: "medium", 4: "medium", 6: None}


def test_weekend_only_data_has_no_rate(spark, example):
    facts, repos, _ = example
    weekend = facts.filter(F.col("deploy_id") == 3)
    got = metrics.compute_deployment_frequency(weekend, repos).collect()
    assert got[0]["deploys_per_business_day"] is None and got[0]["dora_class"] == "Low"


def test_iso_week_of_year_end(spark, example):
    facts, repos, _ = example
    d = facts.filter("deploy_id = 1").withColumn("timestamp_deploy", F.lit(dt.datetime(2024, 12, 30, 12)))
    got = metrics.compute_weekly_deployment_frequency(d, repos).collect()
    assert (got[0]["year"], got[0]["week_number"]) == (2024, 1)
