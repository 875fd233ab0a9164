"""Each query against its independent DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from deployscope.plans import (
    analysis, duckdb_sql, elt, flow, metrics, outages, outcomes, patterns, pipeline, publishing, reviews, search, star, team,
)
from deployscope.streaming.outages import open_outage_alerts
from tests.compare import assert_same_rows

QUERIES = {
    "kpi_period_over_period": analysis.kpi_period_over_period,
    "metrics_by_time_grain": analysis.metrics_by_time_grain,
    "adoption_verdict": analysis.adoption_verdict,
    "pull_request_search": analysis.pull_request_search,
    "open_outage_alerts": open_outage_alerts,
    "outage_duration_estimate": outages.outage_duration_estimate,
    "failure_patterns": patterns.failure_patterns,
    "review_loop_flow": reviews.review_loop_flow,
    "ai_time_balance": reviews.ai_time_balance,
    "pull_text_search": search.pull_text_search,
    "deployment_frequency": metrics.deployment_frequency,
    "lead_time": metrics.lead_time,
    "change_failure_rate": metrics.change_failure_rate,
    "time_to_recovery": metrics.time_to_recovery,
    "ai_impact": metrics.ai_impact,
    "balance_score": metrics.balance_score,
    "balance_score_rollbacks": metrics.balance_score_rollbacks,
    "failure_flags": metrics.failure_flags,
    "ai_band": metrics.ai_band,
    "ai_band_right_closed": metrics.ai_band_right_closed,
    "dora_classify": metrics.dora_classify,
    "weekly_deployment_frequency": metrics.weekly_deployment_frequency,
    "lead_time_by_squad_adoption": metrics.lead_time_by_squad_adoption,
    "monthly_cfr_by_ai_band": metrics.monthly_cfr_by_ai_band,
    "mttr_by_repository": metrics.mttr_by_repository,
    "ai_impact_rollbacks": metrics.ai_impact_rollbacks,
    "deploys_wide": star.deploys_wide,
    "squad_success_share": analysis.squad_success_share,
    "audience_views": analysis.audience_views,
    "slice_filter": star.slice_filter,
    "period_presets": star.period_presets,
    "failure_by_time_slot": analysis.failure_by_time_slot,
    "failure_cost": analysis.failure_cost,
    "delivery_roi": analysis.delivery_roi,
    "before_after_own_adoption": analysis.before_after_own_adoption,
    "review_load_by_ai_share": analysis.review_load_by_ai_share,
    "metrics_by_segment": analysis.metrics_by_segment,
    "business_days": elt.business_days,
    "cascading_repo_options": analysis.cascading_repo_options,
    "classify_criticality": elt.classify_criticality,
    "repository_dimension": elt.repository_dimension,
    "load_row_counts": pipeline.load_row_counts,
    "stage_deduplicate": elt.stage_deduplicate,
    "derive_change_volume": elt.derive_change_volume,
    "active_contributors": elt.active_contributors,
    "assistant_usage_summary": elt.assistant_usage_summary,
    "raw_retention": pipeline.raw_retention,
    "quality_relationships": pipeline.quality_relationships,
    "key_constraint_check": pipeline.key_constraint_check,
    "sprint_carryover": team.sprint_carryover,
    "reviewer_turnaround": team.reviewer_turnaround,
    "review_load_per_reviewer": team.review_load_per_reviewer,
    "issue_cycle_time": team.issue_cycle_time,
    "review_wait_after_push": team.review_wait_after_push,
    "engineer_ai_usage_vs_speed": team.engineer_ai_usage_vs_speed,
    "board_sprint_delivery": team.board_sprint_delivery,
    "balance_score_status": metrics.balance_score_status,
    "threshold_alerts": analysis.threshold_alerts,
    "trend_divergence": analysis.trend_divergence,
    "ai_correlation": analysis.ai_correlation,
    "deploy_enrichment": elt.deploy_enrichment,
    "stage_typed": elt.stage_typed,
    "stage_reject_invalid": elt.stage_reject_invalid,
    "quality_column_rules": pipeline.quality_column_rules,
    "quality_freshness": pipeline.quality_freshness,
    "lead_time_breakdown": elt.lead_time_breakdown,
    "board_report": publishing.board_report,
    "audience_publish": publishing.audience_publish,
    "dashboard_refresh": publishing.dashboard_refresh,
    "month_close_restatement": publishing.month_close_restatement,
    "issue_time_to_market": flow.issue_time_to_market,
    "release_review_audit": flow.release_review_audit,
    "review_backlog": flow.review_backlog,
    "failure_triage": flow.failure_triage,
    "adoption_effect_vs_control": outcomes.adoption_effect_vs_control,
}


def test_every_statement_has_a_query():
    assert set(duckdb_sql.ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf_mid, name):
    assert_same_rows(QUERIES[name](spark, sf_mid), sf_mid, duckdb_sql.ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["deployment_frequency", "lead_time", "time_to_recovery", "balance_score",
                                  "deploys_wide", "quality_relationships", "stage_deduplicate",
                                  "sprint_carryover", "reviewer_turnaround", "review_load_per_reviewer",
                                  "issue_cycle_time", "review_wait_after_push", "engineer_ai_usage_vs_speed",
                                  "board_sprint_delivery", "board_report", "audience_publish", "dashboard_refresh",
                                  "issue_time_to_market", "release_review_audit", "review_backlog", "failure_triage",
                                  "month_close_restatement", "adoption_effect_vs_control", "open_outage_alerts",
                                  "outage_duration_estimate", "failure_patterns", "review_loop_flow", "ai_time_balance",
                                  "pull_text_search", "kpi_period_over_period", "metrics_by_time_grain",
                                  "adoption_verdict", "pull_request_search"])
def test_query_matches_sql_on_odd_rows(spark, name):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    assert_same_rows(QUERIES[name](spark, odd), odd, duckdb_sql.ORACLE_SQL[name])
