"""Deploy risk: useful on later deploys, and blind to their outcomes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from deployscope.functions import expressions as X
from deployscope.plans import outcomes
from deployscope.plans.star import production_deploys
from deployscope.sources.tables import read_table
from tests.conftest import data_root

SEPTEMBER = 20250901


@pytest.fixture(scope="module")
def sf_large() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_risk_beats_each_scenarios_past_failing_share(spark, sf_large):
    deploys = production_deploys(read_table(spark, sf_large, "deploy_facts")).select(
        "deploy_id", "scenario", "time_id", X.is_failure().cast("double").alias("failed"))
    past = deploys.filter(F.col("time_id") < SEPTEMBER).groupBy("scenario").agg(F.avg("failed").alias("share"))
    later = deploys.filter(F.col("time_id") >= SEPTEMBER)
    scored = outcomes.deploy_risk_scoring(spark, sf_large)
    assert scored.count() == later.count()
    errors = later.join(scored.drop("scenario"), "deploy_id").join(past, "scenario").agg(
        F.avg(F.pow(F.col("failure_risk") - F.col("failed"), 2)), F.avg(F.pow(F.col("share") - F.col("failed"), 2))).first()
    assert errors[0] < errors[1]


def test_outcomes_of_scored_deploys_change_no_risk(spark, sf_small, scratch_dir):
    for table in ("repositories", "engineers"):
        read_table(spark, sf_small, table).write.parquet(f"{scratch_dir}/{table}.parquet")
    later = F.col("time_id") >= SEPTEMBER
    # Made-up outcomes: every scored deploy fails.
    read_table(spark, sf_small, "deploy_facts").withColumns({
        "deploy_status": F.when(later, "failure").otherwise(F.col("deploy_status")),
        "is_rollback": F.when(later, True).otherwise(F.col("is_rollback")),
    }).coalesce(1).write.parquet(f"{scratch_dir}/deploy_facts.parquet")
    before, after = ({r.deploy_id: r.failure_risk for r in outcomes.deploy_risk_scoring(spark, d).collect()} for d in (sf_small, scratch_dir))
    assert before == pytest.approx(after, abs=1e-6)


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    from deployscope.operators import derive
    from deployscope.plans import analysis

    def plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    assert "EqualTo(scenario," in plan(analysis.pull_request_search(spark, sf_small))
    assert "message" not in plan(derive.derive_change_volume(read_table(spark, sf_small, "commits")))
    assert "body" not in plan(derive.review_summary(read_table(spark, sf_small, "reviews")))
