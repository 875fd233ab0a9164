"""Independent DuckDB statements of what the queries return, used to test them.

Each constant is written from the query's definition, not from the Spark
code, over the input tables registered as views under their own names. DuckDB
rounds doubles differently from Spark, so rounding goes through the value's
shortest decimal text (half away from zero), which is what Spark's ``round``
does. Integer results are cast to the widths the Spark queries return.
"""

from __future__ import annotations


def _r(expr: str, n: int) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {n}) AS DOUBLE)"


def _tier_freq(v: str) -> str:
    return f"CASE WHEN ({v}) >= 1 THEN 'Elite' WHEN ({v}) >= 1.0/7 THEN 'High' WHEN ({v}) >= 1.0/30 THEN 'Medium' ELSE 'Low' END"


def _tier_hours(v: str) -> str:
    return f"CASE WHEN ({v}) < 1 THEN 'Elite' WHEN ({v}) < 24 THEN 'High' WHEN ({v}) < 168 THEN 'Medium' ELSE 'Low' END"


def _tier_frac(v: str) -> str:
    return f"CASE WHEN ({v}) < 0.05 THEN 'Elite' WHEN ({v}) < 0.10 THEN 'High' WHEN ({v}) < 0.15 THEN 'Medium' ELSE 'Low' END"


_FACTS = "(SELECT DISTINCT * FROM deploy_facts)"
_PROD = "(SELECT DISTINCT * FROM deploy_facts WHERE environment = 'production')"
_FAIL = "(coalesce(is_rollback, false) OR coalesce(deploy_status = 'failure', false))"
_INCIDENT = "(coalesce(is_rollback, false) OR coalesce(deploy_status IN ('failure', 'rolled_back'), false))"
_BAND = "CASE WHEN ai_generated_pct >= 0.7 THEN 'high' WHEN ai_generated_pct >= 0.3 THEN 'medium' ELSE 'low' END"
_WIDE = f"""(SELECT f.*, CAST(f.timestamp_deploy AS DATE) AS date_full, r.repo_name, r.squad, r.criticality_level,
    r.ai_adoption_level, r.ai_tool_used, r.tech_stack, r.service_type, e.full_name AS engineer_name,
    e.github_username, e.seniority_level, e.uses_ai_tools,
    (coalesce(f.is_rollback, false) OR coalesce(f.deploy_status = 'failure', false)) AS is_failure
  FROM {_PROD} f JOIN repositories r ON f.repository_id = r.repository_id
  JOIN engineers e ON f.engineer_id = e.engineer_id)"""

DEPLOYMENT_FREQUENCY_SQL = f"""
WITH days AS (
  SELECT scenario, count(DISTINCT CAST(timestamp_deploy AS DATE)) AS bd FROM deploy_facts
  WHERE isodow(CAST(timestamp_deploy AS DATE)) <= 5 GROUP BY scenario),
sq AS (
  SELECT f.scenario, r.squad, count(*) AS total_deploys, count(*) FILTER (WHERE deploy_status = 'success') AS ok
  FROM {_PROD} f JOIN repositories r USING (repository_id) GROUP BY f.scenario, r.squad)
SELECT sq.scenario, squad, total_deploys, ok AS success_deploys,
  {_r("ok / nullif(bd, 0)::DOUBLE", 3)} AS deploys_per_business_day,
  {_tier_freq("ok / nullif(bd, 0)::DOUBLE")} AS dora_class
FROM sq LEFT JOIN days USING (scenario)
"""

LEAD_TIME_SQL = f"""
SELECT scenario, CASE WHEN CAST(timestamp_deploy AS DATE) < DATE '2025-03-01' THEN 'pre' ELSE 'post' END AS period,
  count(*) AS n_deploys,
  {_r("avg(lead_time_minutes) / 60.0", 2)} AS avg_lead_time_h,
  {_r("quantile_cont(lead_time_minutes, 0.5) / 60.0", 2)} AS median_lead_time_h,
  {_r("quantile_cont(lead_time_minutes, 0.95) / 60.0", 2)} AS p95_lead_time_h,
  {_tier_hours("avg(lead_time_minutes) / 60.0")} AS dora_class
FROM {_PROD} GROUP BY 1, 2
"""

CHANGE_FAILURE_RATE_SQL = f"""
SELECT scenario, {_BAND} AS ai_band, count(*) AS total_deploys, count(*) FILTER (WHERE {_FAIL}) AS failed_deploys,
  {_r(f"100.0 * count(*) FILTER (WHERE {_FAIL}) / count(*)", 2)} AS cfr_pct,
  {_tier_frac(f"count(*) FILTER (WHERE {_FAIL}) * 1.0 / count(*)")} AS dora_class
FROM {_PROD} GROUP BY 1, 2
"""

TIME_TO_RECOVERY_SQL = f"""
SELECT f.scenario, r.criticality_level, count(*) AS total_incidents,
  {_r("avg(recovery_time_minutes)", 1)} AS avg_mttr_min,
  {_r("avg(recovery_time_minutes) / 60.0", 2)} AS avg_mttr_h,
  {_r("quantile_cont(recovery_time_minutes, 0.5) / 60.0", 2)} AS median_mttr_h,
  {_r("max(recovery_time_minutes) / 60.0", 2)} AS max_mttr_h,
  {_tier_hours("avg(recovery_time_minutes) / 60.0")} AS dora_class
FROM {_FACTS} f JOIN repositories r USING (repository_id)
WHERE recovery_time_minutes IS NOT NULL AND {_INCIDENT}
GROUP BY 1, 2
"""

AI_IMPACT_SQL = f"""
SELECT scenario, {_BAND} AS ai_band, count(*) AS n_deploys,
  {_r("avg(lead_time_minutes) / 60.0", 2)} AS avg_lead_time_h,
  {_r("avg(pr_review_time_minutes) / 60.0", 2)} AS avg_review_time_h,
  {_r("avg(num_comments_review)", 1)} AS avg_comments,
  {_r("avg(num_revisions_requested)", 1)} AS avg_revisions,
  {_r(f"100.0 * count(*) FILTER (WHERE {_FAIL}) / count(*)", 2)} AS failure_rate_pct
FROM {_PROD} GROUP BY 1, 2
"""


def _balance(fail: str, rf: int, rs: int, rh: int) -> str:
    return f"""
WITH m AS (
  SELECT scenario, CAST(year(timestamp_deploy) AS INTEGER) AS year, CAST(month(timestamp_deploy) AS INTEGER) AS month_number,
    count(*) / 30.0 AS f,
    1.0 / nullif(avg(lead_time_minutes) / 60.0, 0) AS s,
    1.0 - count(*) FILTER (WHERE {fail}) * 1.0 / count(*) AS h,
    1.0 / nullif(avg(recovery_time_minutes) FILTER (WHERE coalesce(is_rollback, false)) / 60.0, 0) AS r
  FROM {_PROD} GROUP BY 1, 2, 3)
SELECT scenario, year, month_number, {_r("f", rf)} AS deploy_freq, {_r("s", rs)} AS speed_score,
  {_r("h", rh)} AS stability_score,
  {_r("(f * s) / nullif((1 - h) * (1 / r), 0)", 2)} AS dora_balance_score
FROM m
"""


BALANCE_SCORE_SQL = _balance(_FAIL, 2, 3, 3)
BALANCE_SCORE_ROLLBACKS_SQL = _balance("coalesce(is_rollback, false)", 2, 2, 2)

FAILURE_FLAGS_SQL = f"""
SELECT deploy_id, {_FAIL} AS is_failure, {_INCIDENT} AS is_incident, coalesce(is_rollback, false) AS is_rollback_only,
  recovery_time_minutes IS NOT NULL AS has_recovery
FROM {_FACTS}
"""

AI_BAND_SQL = f"SELECT deploy_id, ai_generated_pct, {_BAND} AS ai_band FROM {_FACTS}"

AI_BAND_RIGHT_CLOSED_SQL = f"""
SELECT deploy_id, ai_generated_pct,
  CASE WHEN ai_generated_pct > -0.01 AND ai_generated_pct <= 0.3 THEN 'low'
       WHEN ai_generated_pct > 0.3 AND ai_generated_pct <= 0.7 THEN 'medium'
       WHEN ai_generated_pct > 0.7 AND ai_generated_pct <= 1.01 THEN 'high' END AS ai_band
FROM {_FACTS}
"""

DORA_CLASSIFY_SQL = f"""
WITH g AS (
  SELECT scenario, repository_id,
    count(*) FILTER (WHERE deploy_status = 'success') / 523.0 AS deploy_freq,
    avg(lead_time_minutes) / 60.0 AS lead_time_h,
    count(*) FILTER (WHERE {_FAIL}) * 1.0 / count(*) AS cfr,
    avg(recovery_time_minutes) FILTER (WHERE {_FAIL}) / 60.0 AS mttr_h
  FROM {_PROD} GROUP BY 1, 2)
SELECT scenario, repository_id, 'deploy_freq' AS metric, deploy_freq AS value, {_tier_freq("deploy_freq")} AS tier FROM g
UNION ALL SELECT scenario, repository_id, 'lead_time_h', lead_time_h, {_tier_hours("lead_time_h")} FROM g
UNION ALL SELECT scenario, repository_id, 'cfr', cfr, {_tier_frac("cfr")} FROM g
UNION ALL SELECT scenario, repository_id, 'mttr_h', mttr_h, {_tier_hours("mttr_h")} FROM g
"""

WEEKLY_DEPLOYMENT_FREQUENCY_SQL = f"""
SELECT f.scenario, CAST(year(timestamp_deploy) AS INTEGER) AS year, CAST(weekofyear(timestamp_deploy) AS INTEGER) AS week_number,
  r.squad, count(*) AS total_deploys, count(*) / 5.0 AS deploys_per_day
FROM {_PROD} f JOIN repositories r USING (repository_id)
WHERE deploy_status = 'success' AND isodow(CAST(timestamp_deploy AS DATE)) <= 5
GROUP BY 1, 2, 3, 4
"""

LEAD_TIME_BY_SQUAD_ADOPTION_SQL = f"""
SELECT f.scenario, r.squad, r.ai_adoption_level,
  {_r("avg(lead_time_minutes)", 2)} AS avg_lead_time_min,
  {_r("avg(lead_time_minutes) / 60.0", 2)} AS avg_lead_time_hours,
  CAST(quantile_cont(lead_time_minutes, 0.5) AS DOUBLE) AS median_lead_time,
  CAST(quantile_cont(lead_time_minutes, 0.95) AS DOUBLE) AS p95_lead_time
FROM {_PROD} f JOIN repositories r USING (repository_id) GROUP BY 1, 2, 3
"""

MONTHLY_CFR_BY_AI_BAND_SQL = f"""
SELECT scenario, CAST(year(timestamp_deploy) AS INTEGER) AS year, CAST(month(timestamp_deploy) AS INTEGER) AS month_number,
  strftime(timestamp_deploy, '%B') AS month_name, {_BAND} AS ai_segment, count(*) AS total_deploys,
  count(*) FILTER (WHERE {_FAIL}) AS failed_deploys,
  {_r(f"100.0 * count(*) FILTER (WHERE {_FAIL}) / count(*)", 2)} AS change_failure_rate_pct
FROM {_PROD} GROUP BY 1, 2, 3, 4, 5
"""

MTTR_BY_REPOSITORY_SQL = f"""
SELECT f.scenario, r.repo_name, r.criticality_level, r.ai_adoption_level, count(*) AS total_incidents,
  {_r("avg(recovery_time_minutes)", 2)} AS avg_mttr_minutes,
  {_r("avg(recovery_time_minutes) / 60.0", 2)} AS avg_mttr_hours,
  {_r("max(recovery_time_minutes) / 60.0", 2)} AS max_mttr_hours,
  {_r("min(recovery_time_minutes) / 60.0", 2)} AS min_mttr_hours
FROM {_FACTS} f JOIN repositories r USING (repository_id) WHERE {_INCIDENT} GROUP BY 1, 2, 3, 4
"""

AI_IMPACT_ROLLBACKS_SQL = f"""
SELECT scenario, {_BAND} AS ai_band, count(*) AS total_deploys,
  {_r("avg(lead_time_minutes) / 60.0", 1)} AS avg_lead_time_hours,
  {_r("avg(pr_review_time_minutes) / 60.0", 1)} AS avg_review_time_hours,
  {_r("avg(num_comments_review)", 1)} AS avg_comments,
  {_r("avg(num_revisions_requested)", 1)} AS avg_revisions,
  {_r("100.0 * count(*) FILTER (WHERE coalesce(is_rollback, false)) / count(*)", 1)} AS failure_rate_pct,
  {_r("avg(recovery_time_minutes) FILTER (WHERE coalesce(is_rollback, false)) / 60.0", 1)} AS avg_mttr_hours
FROM {_FACTS} GROUP BY 1, 2
"""

DEPLOYS_WIDE_SQL = f"""
SELECT deploy_id, scenario, timestamp_deploy, date_full, lead_time_minutes, recovery_time_minutes, is_rollback, is_hotfix,
  ai_generated_pct, pr_review_time_minutes, num_comments_review, num_approvals, num_revisions_requested, deploy_status,
  deploy_trigger, environment, lines_added, lines_removed, pr_number, pr_title, repo_name, squad, criticality_level,
  ai_adoption_level, ai_tool_used, engineer_name, github_username, seniority_level, uses_ai_tools, is_failure,
  date_full >= DATE '2025-03-01' AS is_after_ai,
  CASE WHEN ai_generated_pct > -0.01 AND ai_generated_pct <= 0.3 THEN 'low'
       WHEN ai_generated_pct > 0.3 AND ai_generated_pct <= 0.7 THEN 'medium'
       WHEN ai_generated_pct > 0.7 AND ai_generated_pct <= 1.01 THEN 'high' END AS ai_band
FROM {_WIDE}
"""

SQUAD_STATUS_COUNTS_SQL = f"SELECT scenario, squad, deploy_status, count(*) AS n FROM {_WIDE} GROUP BY 1, 2, 3"

REPO_FAILURE_RATE_SQL = f"""
SELECT scenario, repo_name, count(*) AS total, count(*) FILTER (WHERE is_failure) AS failures,
  100.0 * count(*) FILTER (WHERE is_failure) / count(*) AS cfr_pct
FROM {_WIDE} GROUP BY 1, 2
"""

SQUAD_SUCCESS_SHARE_SQL = f"""
SELECT scenario, squad, deploy_status, count(*) AS n,
  count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY scenario, squad) AS share
FROM {_WIDE} GROUP BY 1, 2, 3
"""

AUDIENCE_VIEWS_SQL = f"""
SELECT scenario, squad, count(*) AS n_deploys, count(*) FILTER (WHERE is_failure) AS n_failures,
  100.0 * count(*) FILTER (WHERE is_failure) / count(*) AS cfr_pct, avg(lead_time_minutes) / 60.0 AS avg_lead_time_h,
  count(DISTINCT engineer_id) AS n_engineers
FROM {_WIDE} GROUP BY 1, 2
"""

SLICE_FILTER_SQL = f"""
SELECT deploy_id, scenario, squad, repo_name, date_full, ai_adoption_level FROM {_WIDE}
WHERE squad IN ('Payments', 'Growth') AND date_full BETWEEN DATE '2024-06-01' AND DATE '2025-05-31'
  AND ai_adoption_level <> 'none'
"""

PERIOD_PRESETS_SQL = f"""
WITH p(preset, start_date, end_date) AS (VALUES
  ('all', DATE '2024-01-01', DATE '2025-12-31'), ('last_90_days', DATE '2025-10-02', DATE '2025-12-31'),
  ('last_180_days', DATE '2025-07-04', DATE '2025-12-31'), ('post_adoption', DATE '2025-03-01', DATE '2025-12-31'),
  ('custom', DATE '2024-03-01', DATE '2024-08-31')),
s AS (SELECT DISTINCT scenario FROM {_WIDE})
SELECT s.scenario, p.preset, p.start_date, p.end_date,
  (SELECT count(*) FROM {_WIDE} w WHERE w.scenario = s.scenario AND w.date_full BETWEEN p.start_date AND p.end_date) AS n_deploys
FROM s, p
"""

KPI_SUMMARY_SQL = f"""
WITH g AS (
  SELECT scenario,
    count(*) FILTER (WHERE date_full BETWEEN DATE '2025-01-01' AND DATE '2025-06-30') AS n,
    count(*) FILTER (WHERE date_full BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND deploy_status = 'success') AS ok,
    avg(lead_time_minutes) FILTER (WHERE date_full BETWEEN DATE '2025-01-01' AND DATE '2025-06-30') AS lead,
    count(*) FILTER (WHERE date_full BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND is_failure) AS fails,
    avg(recovery_time_minutes) FILTER (WHERE date_full BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND is_failure) AS rec,
    avg(ai_generated_pct) FILTER (WHERE date_full BETWEEN DATE '2025-01-01' AND DATE '2025-06-30') AS ai
  FROM {_WIDE} GROUP BY scenario)
SELECT scenario,
  CASE WHEN n = 0 THEN 0.0 ELSE ok / 129.0 END AS deploy_freq,
  CASE WHEN n = 0 THEN 0.0 ELSE lead / 60.0 END AS lead_time_h,
  CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * fails / n END AS cfr_pct,
  CASE WHEN n = 0 THEN 0.0 ELSE coalesce(rec / 60.0, 0.0) END AS mttr_h,
  CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * ai END AS ai_pct,
  n AS n_deploys
FROM g
"""

FAILURE_HEATMAP_SQL = f"""
SELECT scenario, CAST(hour(timestamp_deploy) AS INTEGER) AS hour,
  count(*) FILTER (WHERE isodow(date_full) = 1) AS Monday, count(*) FILTER (WHERE isodow(date_full) = 2) AS Tuesday,
  count(*) FILTER (WHERE isodow(date_full) = 3) AS Wednesday, count(*) FILTER (WHERE isodow(date_full) = 4) AS Thursday,
  count(*) FILTER (WHERE isodow(date_full) = 5) AS Friday, count(*) FILTER (WHERE isodow(date_full) = 6) AS Saturday,
  count(*) FILTER (WHERE isodow(date_full) = 7) AS Sunday
FROM {_WIDE} WHERE is_failure GROUP BY 1, 2
"""

FILTER_OPTIONS_SQL = f"""
SELECT DISTINCT 'squad' AS dimension, squad AS value FROM {_WIDE} WHERE squad IS NOT NULL
UNION SELECT DISTINCT 'repo', repo_name FROM {_WIDE} WHERE repo_name IS NOT NULL
"""

RECENT_PULL_REQUESTS_SQL = f"""
SELECT scenario, deploy_id, pr_number, pr_title, github_username, squad, repo_name,
  round_even(ai_generated_pct * 100, 1) AS ai_pct, round_even(pr_review_time_minutes / 60.0, 2) AS review_h,
  num_comments_review, num_revisions_requested, lines_added, lines_removed, deploy_status, timestamp_deploy
FROM (SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY timestamp_deploy DESC, deploy_id) AS rk FROM {_WIDE})
WHERE rk <= 200
"""

FAILURE_BY_TIME_SLOT_SQL = f"""
SELECT scenario, CAST(isodow(timestamp_deploy) AS INTEGER) AS weekday,
  CAST(6 + 3 * floor((hour(timestamp_deploy) - 6) / 3) AS INTEGER) AS slot_start_hour,
  count(*) AS deploys, count(*) FILTER (WHERE {_FAIL}) AS failures,
  100.0 * count(*) FILTER (WHERE {_FAIL}) / count(*) AS cfr_pct
FROM {_PROD} WHERE isodow(timestamp_deploy) <= 5 AND hour(timestamp_deploy) >= 6 GROUP BY 1, 2, 3
"""

FAILURE_COST_SQL = f"""
SELECT f.scenario, r.squad, count(*) AS n_incidents, CAST(sum(recovery_time_minutes) AS BIGINT) AS downtime_minutes,
  sum(recovery_time_minutes * CASE r.criticality_level WHEN 'critical' THEN 1000.0 WHEN 'high' THEN 300.0
        WHEN 'medium' THEN 50.0 WHEN 'low' THEN 10.0 ELSE 0.0 END
      + recovery_time_minutes / 60.0 * 120.0
      + CASE r.criticality_level WHEN 'critical' THEN 0.02 WHEN 'high' THEN 0.01 WHEN 'medium' THEN 0.005
        WHEN 'low' THEN 0.001 ELSE 0.0 END * 5000.0) AS total_cost
FROM {_PROD} f JOIN repositories r USING (repository_id)
WHERE {_FAIL} AND recovery_time_minutes IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_ROI_SQL = f"""
SELECT f.scenario, r.squad, CAST(date_trunc('month', timestamp_deploy) AS DATE) AS month,
  count(*) FILTER (WHERE deploy_status = 'success' AND starts_with(lower(ltrim(pr_title, ' ')), 'feat:')) AS features,
  count(DISTINCT engineer_id) AS engineers,
  count(*) FILTER (WHERE deploy_status = 'success' AND starts_with(lower(ltrim(pr_title, ' ')), 'feat:')) * 3000.0
    - (5000.0 + count(DISTINCT engineer_id) * 10000.0) AS roi
FROM {_PROD} f JOIN repositories r USING (repository_id) GROUP BY 1, 2, 3
"""

BEFORE_AFTER_OWN_ADOPTION_SQL = f"""
WITH j AS (
  SELECT f.*, CASE WHEN r.ai_adoption_level = 'none' THEN NULL ELSE coalesce(r.adoption_date, DATE '2025-03-01') END AS adopted
  FROM {_PROD} f JOIN repositories r USING (repository_id))
SELECT scenario, repository_id,
  CASE WHEN adopted IS NULL THEN 'never' WHEN CAST(timestamp_deploy AS DATE) < adopted THEN 'pre' ELSE 'post' END AS period,
  count(*) AS n_deploys, 100.0 * count(*) FILTER (WHERE {_FAIL}) / count(*) AS cfr_pct,
  avg(lead_time_minutes) / 60.0 AS avg_lead_time_h, avg(pr_review_time_minutes) / 60.0 AS avg_review_time_h,
  avg(recovery_time_minutes) FILTER (WHERE {_FAIL}) / 60.0 AS avg_mttr_h
FROM j GROUP BY 1, 2, 3
"""

REVIEW_LOAD_BY_AI_SHARE_SQL = f"""
SELECT scenario, CASE WHEN ai_generated_pct > 0.6 THEN 'above' ELSE 'at_or_below' END AS ai_group,
  count(*) AS n_deploys, avg(pr_review_time_minutes) / 60.0 AS avg_review_time_h,
  avg(lines_added + lines_removed) AS avg_change_size, count(*) FILTER (WHERE is_failure) AS n_failures,
  100.0 * count(*) FILTER (WHERE is_failure) / count(*) AS cfr_pct
FROM {_WIDE} WHERE ai_generated_pct IS NOT NULL GROUP BY 1, 2
"""

METRICS_BY_SEGMENT_SQL = f"""
WITH s AS (
  SELECT scenario, 'tech_stack' AS segment, tech_stack AS segment_value, * EXCLUDE (scenario) FROM {_WIDE}
  UNION ALL SELECT scenario, 'service_type', service_type, * EXCLUDE (scenario) FROM {_WIDE}
  UNION ALL SELECT scenario, 'ai_tool_used', ai_tool_used, * EXCLUDE (scenario) FROM {_WIDE}
  UNION ALL SELECT scenario, 'deploy_trigger', deploy_trigger, * EXCLUDE (scenario) FROM {_WIDE}
  UNION ALL SELECT scenario, 'seniority_ai', seniority_level || '|' || CAST(uses_ai_tools AS VARCHAR), * EXCLUDE (scenario) FROM {_WIDE})
SELECT scenario, segment, segment_value, count(*) AS n_deploys,
  100.0 * count(*) FILTER (WHERE is_failure) / count(*) AS cfr_pct,
  avg(lead_time_minutes) / 60.0 AS avg_lead_time_h, avg(pr_review_time_minutes) / 60.0 AS avg_review_time_h
FROM s GROUP BY 1, 2, 3
"""

BUSINESS_DAYS_SQL = """
SELECT sprint_id, start_date, end_date,
  CAST(greatest(1, (SELECT count(*) FROM range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
                    WHERE isodow(d) <= 5)) AS INTEGER) AS business_days
FROM sprints
"""

CASCADING_REPO_OPTIONS_SQL = "SELECT DISTINCT repo_name FROM repositories WHERE squad IN ('Payments', 'Mobile')"

CLASSIFY_CRITICALITY_SQL = """
SELECT repository_id,
  coalesce(criticality_level, CASE service_type WHEN 'api' THEN 'high' WHEN 'worker' THEN 'medium'
    WHEN 'frontend' THEN 'medium' WHEN 'library' THEN 'low' WHEN 'data_job' THEN 'low' END, 'medium') AS criticality_level,
  CASE WHEN criticality_level IS NOT NULL THEN 'stored'
       WHEN service_type IN ('api', 'worker', 'frontend', 'library', 'data_job') THEN 'rule' ELSE 'default' END AS source
FROM repositories
"""

REPOSITORY_DIMENSION_SQL = """
SELECT repository_id, repo_name, org || '/' || repo_name AS repo_full_name, squad, tech_stack, service_type,
  criticality_level, ai_adoption_level, ai_tool_used,
  CASE WHEN ai_adoption_level = 'none' THEN NULL ELSE coalesce(adoption_date, DATE '2025-03-01') END AS adoption_date,
  creation_date
FROM repositories
"""

LOAD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}"
    for t in ("repositories", "engineers", "pulls", "commits", "reviews", "deploy_feed", "issues", "sprints",
              "assistant_usage", "deploy_facts")
)

STAGE_DEDUPLICATE_SQL = """
SELECT pr_id, repository_id, pr_number, author_id, title, branch, state, opened_at, merged_at, closed_at, _ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY _ingested_at DESC, merged_at IS NOT NULL DESC,
        closed_at IS NOT NULL DESC) AS rk FROM pulls) WHERE rk = 1
"""

DERIVE_CHANGE_VOLUME_SQL = """
SELECT pr_id, count(*) AS n_commits, CAST(sum(lines_added) AS BIGINT) AS lines_added,
  CAST(sum(lines_removed) AS BIGINT) AS lines_removed
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY _ingested_at DESC, pr_id DESC,
        repository_id DESC, author_id DESC, committed_at DESC, lines_added DESC) AS rk FROM commits) WHERE rk = 1)
WHERE pr_id IS NOT NULL GROUP BY pr_id
"""

ACTIVE_CONTRIBUTORS_SQL = """
SELECT r.repository_id, count(DISTINCT c.author_id) AS active_contributors
FROM repositories r LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY _ingested_at DESC,
    pr_id DESC, repository_id DESC, author_id DESC, committed_at DESC, lines_added DESC) AS rk FROM commits) WHERE rk = 1) c
  ON c.repository_id = r.repository_id
  AND CAST(c.committed_at AS DATE) BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'
GROUP BY r.repository_id
"""

ASSISTANT_USAGE_SUMMARY_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY engineer_id, usage_date, tool ORDER BY _ingested_at DESC) AS rk
           FROM assistant_usage) WHERE rk = 1)
SELECT tool, CAST(date_trunc('month', usage_date) AS DATE) AS month, count(DISTINCT engineer_id) AS engineers,
  CAST(sum(suggestions_shown) AS BIGINT) AS suggestions_shown, CAST(sum(suggestions_accepted) AS BIGINT) AS suggestions_accepted,
  sum(suggestions_accepted) / nullif(sum(suggestions_shown), 0)::DOUBLE AS acceptance_rate,
  CAST(sum(lines_accepted) AS BIGINT) AS lines_accepted
FROM u GROUP BY 1, 2
"""

RAW_RETENTION_SQL = """
SELECT CAST(_ingested_at AS DATE) AS ingest_date, count(*) AS rows, CAST(_ingested_at AS DATE) < DATE '2024-03-15' AS expired
FROM deploy_feed GROUP BY 1, 3
"""


def _orphans(child: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}.{col}' AS child, '{parent}.{pcol}' AS parent, count(*) AS orphan_rows, "
            f"count(DISTINCT c.{col}) AS orphan_keys FROM {child} c WHERE c.{col} IS NOT NULL "
            f"AND c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")


QUALITY_RELATIONSHIPS_SQL = " UNION ALL ".join(_orphans(*r) for r in (
    ("pulls", "repository_id", "repositories", "repository_id"),
    ("commits", "repository_id", "repositories", "repository_id"),
    ("deploy_facts", "repository_id", "repositories", "repository_id"),
    ("pulls", "author_id", "engineers", "engineer_id"),
    ("commits", "author_id", "engineers", "engineer_id"),
    ("reviews", "reviewer_id", "engineers", "engineer_id"),
    ("issues", "assignee_id", "engineers", "engineer_id"),
    ("assistant_usage", "engineer_id", "engineers", "engineer_id"),
    ("deploy_facts", "engineer_id", "engineers", "engineer_id"),
    ("commits", "pr_id", "pulls", "pr_id"),
    ("reviews", "pr_id", "pulls", "pr_id"),
    ("issues", "sprint_id", "sprints", "sprint_id"),
))

KEY_CONSTRAINT_CHECK_SQL = """
WITH r AS (
  SELECT 'deploy_facts' AS table_name, 'deploy_id' AS column_name, 'unique' AS rule,
    (SELECT count(*) FROM (SELECT deploy_id FROM deploy_facts WHERE deploy_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'deploy_facts', 'deploy_id', 'not_null', count(*) FILTER (WHERE deploy_id IS NULL) FROM deploy_facts
  UNION ALL SELECT 'deploy_facts', 'time_id', 'not_null', count(*) FILTER (WHERE time_id IS NULL) FROM deploy_facts
  UNION ALL SELECT 'deploy_facts', 'repository_id', 'not_null', count(*) FILTER (WHERE repository_id IS NULL) FROM deploy_facts
  UNION ALL SELECT 'deploy_facts', 'engineer_id', 'not_null', count(*) FILTER (WHERE engineer_id IS NULL) FROM deploy_facts
  UNION ALL SELECT 'repositories', 'repository_id', 'unique',
    (SELECT count(*) FROM (SELECT repository_id FROM repositories WHERE repository_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'repositories', 'repository_id', 'not_null', count(*) FILTER (WHERE repository_id IS NULL) FROM repositories
  UNION ALL SELECT 'repositories', 'repo_name', 'not_null', count(*) FILTER (WHERE repo_name IS NULL) FROM repositories
  UNION ALL SELECT 'engineers', 'engineer_id', 'unique',
    (SELECT count(*) FROM (SELECT engineer_id FROM engineers WHERE engineer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'engineers', 'engineer_id', 'not_null', count(*) FILTER (WHERE engineer_id IS NULL) FROM engineers)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
"""

# Query name -> statement.
# Current state of the raw feeds: newest delivery per key; ties on the ordering
# fall to the other columns in table order, larger first, nulls lowest.
_CURRENT_ISSUES = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY _ingested_at DESC,
    resolved_at IS NOT NULL DESC, issue_type DESC NULLS LAST, priority DESC NULLS LAST, status DESC NULLS LAST,
    assignee_id DESC NULLS LAST, sprint_id DESC NULLS LAST, summary DESC NULLS LAST, created_at DESC NULLS LAST,
    resolved_at DESC NULLS LAST) AS rk FROM issues) WHERE rk = 1)"""
_CURRENT_PULLS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pr_id ORDER BY _ingested_at DESC,
    merged_at IS NOT NULL DESC, closed_at IS NOT NULL DESC, repository_id DESC NULLS LAST, pr_number DESC NULLS LAST,
    author_id DESC NULLS LAST, title DESC NULLS LAST, branch DESC NULLS LAST, state DESC NULLS LAST,
    opened_at DESC NULLS LAST, merged_at DESC NULLS LAST, closed_at DESC NULLS LAST) AS rk FROM pulls) WHERE rk = 1)"""
_CURRENT_REVIEWS = """(SELECT review_id, pr_id, reviewer_id, upper(trim(state)) AS state, comment_count, body, submitted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY _ingested_at DESC, pr_id DESC NULLS LAST,
    reviewer_id DESC NULLS LAST, state DESC NULLS LAST, comment_count DESC NULLS LAST, body DESC NULLS LAST,
    submitted_at DESC NULLS LAST) AS rk FROM reviews) WHERE rk = 1)"""


def _minutes(start: str, end: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 60000000.0) AS BIGINT)"


SPRINT_CARRYOVER_SQL = f"""
WITH j AS (
  SELECT c.issue_type, c.resolved_at, s.* FROM {_CURRENT_ISSUES} c JOIN sprints s ON c.sprint_id = s.sprint_id),
g AS (
  SELECT board, sprint_id, sprint_number, sprint_name, start_date, end_date, count(*) AS n_issues,
    count(*) FILTER (WHERE resolved_at IS NOT NULL AND CAST(resolved_at AS DATE) <= end_date) AS n_done_in_sprint,
    count(*) FILTER (WHERE issue_type = 'Bug') AS n_bugs
  FROM j GROUP BY board, sprint_id, sprint_number, sprint_name, start_date, end_date)
SELECT board, sprint_id, sprint_number, sprint_name, start_date, end_date,
  CASE WHEN start_date < DATE '2025-03-01' THEN 'pre' ELSE 'post' END AS period,
  n_issues, n_done_in_sprint, n_issues - n_done_in_sprint AS n_carried_over, n_bugs,
  {_r("100.0 * n_done_in_sprint / n_issues", 2)} AS completion_pct
FROM g
"""

REVIEWER_TURNAROUND_SQL = f"""
WITH f AS (
  SELECT pr_id, reviewer_id, min(submitted_at) AS first_review_at FROM {_CURRENT_REVIEWS}
  WHERE reviewer_id IS NOT NULL AND submitted_at IS NOT NULL GROUP BY pr_id, reviewer_id),
w AS (
  SELECT f.reviewer_id, CAST(date_trunc('month', f.first_review_at) AS DATE) AS month,
    {_minutes("p.opened_at", "f.first_review_at")} AS m
  FROM f LEFT JOIN {_CURRENT_PULLS} p ON f.pr_id = p.pr_id),
h AS (SELECT reviewer_id, month, CASE WHEN m >= 0 THEN m END AS wait_min FROM w)
SELECT reviewer_id, month, count(*) AS n_prs, {_r("round(avg(wait_min) / 60.0, 9)", 2)} AS avg_wait_h,
  {_r("round(quantile_cont(wait_min, 0.5) / 60.0, 9)", 2)} AS median_wait_h,
  {_r("round(quantile_cont(wait_min, 0.9) / 60.0, 9)", 2)} AS p90_wait_h
FROM h GROUP BY reviewer_id, month
"""

_CURRENT_COMMITS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY _ingested_at DESC,
    pr_id DESC NULLS LAST, repository_id DESC NULLS LAST, author_id DESC NULLS LAST, committed_at DESC NULLS LAST,
    lines_added DESC NULLS LAST, lines_removed DESC NULLS LAST, message DESC NULLS LAST) AS rk FROM commits) WHERE rk = 1)"""
_CURRENT_USAGE = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY engineer_id, usage_date, tool ORDER BY
    _ingested_at DESC, suggestions_shown DESC NULLS LAST, suggestions_accepted DESC NULLS LAST,
    lines_suggested DESC NULLS LAST, lines_accepted DESC NULLS LAST) AS rk FROM assistant_usage) WHERE rk = 1)"""


def _hours2(minutes: str) -> str:
    return _r(f"round(({minutes}) / 60.0, 9)", 2)


REVIEW_WAIT_AFTER_PUSH_SQL = f"""
WITH r AS (SELECT * FROM {_CURRENT_REVIEWS} WHERE pr_id IS NOT NULL AND submitted_at IS NOT NULL),
l AS (
  SELECT r.review_id, r.reviewer_id, r.submitted_at, max(c.committed_at) AS last_commit_at
  FROM r LEFT JOIN {_CURRENT_COMMITS} c ON c.pr_id = r.pr_id AND c.committed_at <= r.submitted_at
  GROUP BY r.review_id, r.reviewer_id, r.submitted_at),
w AS (
  SELECT reviewer_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month,
    {_minutes("last_commit_at", "submitted_at")} AS wait_min
  FROM l WHERE reviewer_id IS NOT NULL)
SELECT reviewer_id, month, count(*) AS n_reviews, count(wait_min) AS n_after_commit,
  {_hours2("avg(wait_min)")} AS avg_wait_h, {_hours2("quantile_cont(wait_min, 0.5)")} AS median_wait_h,
  {_hours2("quantile_cont(wait_min, 0.9)")} AS p90_wait_h
FROM w GROUP BY reviewer_id, month
"""

ENGINEER_AI_USAGE_VS_SPEED_SQL = f"""
WITH u AS (
  SELECT engineer_id, CAST(date_trunc('month', usage_date) AS DATE) AS month,
    CAST(sum(suggestions_shown) AS BIGINT) AS shown, CAST(sum(suggestions_accepted) AS BIGINT) AS accepted,
    CAST(sum(lines_accepted) AS BIGINT) AS lines_accepted
  FROM {_CURRENT_USAGE} GROUP BY 1, 2),
p AS (SELECT * FROM {_CURRENT_PULLS} WHERE merged_at IS NOT NULL AND author_id IS NOT NULL),
fc AS (SELECT pr_id, min(committed_at) AS first_commit_at FROM {_CURRENT_COMMITS} WHERE pr_id IS NOT NULL GROUP BY pr_id),
rv AS (SELECT pr_id, max(submitted_at) FILTER (WHERE state = 'APPROVED') AS final_at FROM {_CURRENT_REVIEWS} GROUP BY pr_id),
m AS (
  SELECT p.author_id AS engineer_id, CAST(date_trunc('month', p.merged_at) AS DATE) AS month,
    {_minutes("fc.first_commit_at", "p.merged_at")} AS to_merge, {_minutes("p.opened_at", "rv.final_at")} AS review_min
  FROM p LEFT JOIN fc ON p.pr_id = fc.pr_id LEFT JOIN rv ON p.pr_id = rv.pr_id),
pm AS (
  SELECT engineer_id, month, count(*) AS merged_prs, avg(CASE WHEN to_merge >= 0 THEN to_merge END) AS merge_min,
    avg(review_min) AS review_avg
  FROM m GROUP BY 1, 2)
SELECT coalesce(u.engineer_id, pm.engineer_id) AS engineer_id, coalesce(u.month, pm.month) AS month,
  u.shown AS suggestions_shown, u.accepted AS suggestions_accepted,
  {_r("100.0 * (CAST(u.accepted AS DOUBLE) / nullif(CAST(u.shown AS DOUBLE), 0))", 2)} AS acceptance_pct,
  u.lines_accepted, coalesce(pm.merged_prs, 0) AS merged_prs,
  {_hours2("pm.merge_min")} AS avg_commit_to_merge_h, {_hours2("pm.review_avg")} AS avg_review_time_h
FROM u FULL OUTER JOIN pm ON u.engineer_id = pm.engineer_id AND u.month = pm.month
"""

BOARD_SPRINT_DELIVERY_SQL = f"""
WITH expanded AS (
  SELECT board, sprint_id, sprint_number, sprint_name, start_date,
    CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date_full
  FROM sprints WHERE start_date <= end_date),
days AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY board, date_full ORDER BY start_date DESC, sprint_id DESC) AS rk
                 FROM expanded) WHERE rk = 1),
sprint_days AS (
  SELECT board, sprint_id, sprint_number, sprint_name, min(date_full) AS first_date, max(date_full) AS last_date,
    CAST(greatest(1, count(*) FILTER (WHERE isodow(date_full) <= 5)) AS INTEGER) AS business_days
  FROM days GROUP BY board, sprint_id, sprint_number, sprint_name),
g AS (
  SELECT w.scenario, d.board, d.sprint_id, count(*) AS n_deploys,
    count(*) FILTER (WHERE w.deploy_status = 'success') AS n_success, count(*) FILTER (WHERE w.is_failure) AS n_failures,
    avg(w.lead_time_minutes) AS lead, avg(CASE WHEN w.is_failure THEN w.recovery_time_minutes END) AS rec
  FROM {_WIDE} w JOIN days d ON w.squad = d.board AND w.date_full = d.date_full
  GROUP BY w.scenario, d.board, d.sprint_id)
SELECT g.scenario, g.board, g.sprint_id, s.sprint_number, s.sprint_name, s.first_date, s.last_date, s.business_days,
  g.n_deploys, g.n_success, g.n_failures,
  {_r("CAST(g.n_success AS DOUBLE) / s.business_days", 3)} AS deploys_per_business_day,
  {_tier_freq("CAST(g.n_success AS DOUBLE) / s.business_days")} AS frequency_class,
  {_r("100.0 * (CAST(g.n_failures AS DOUBLE) / g.n_deploys)", 2)} AS cfr_pct,
  {_r("g.lead / 60.0", 2)} AS avg_lead_time_h, {_r("g.rec / 60.0", 2)} AS avg_recovery_h
FROM g JOIN sprint_days s ON g.board = s.board AND g.sprint_id = s.sprint_id
"""

ISSUE_CYCLE_TIME_SQL = f"""
WITH cur AS (SELECT *, {_minutes("created_at", "resolved_at")} AS m FROM {_CURRENT_ISSUES}),
named AS (
  SELECT DISTINCT nullif(regexp_extract(branch, '[A-Z][A-Z0-9]+-[0-9]+', 0), '') AS issue_key FROM {_CURRENT_PULLS}),
r AS (
  SELECT c.issue_type, c.priority, s.board, n.issue_key IS NOT NULL AS has_pr, c.resolved_at IS NOT NULL AS resolved,
    CASE WHEN c.m >= 0 THEN c.m END AS cycle_min
  FROM cur c LEFT JOIN sprints s ON c.sprint_id = s.sprint_id LEFT JOIN named n ON c.issue_key = n.issue_key)
SELECT issue_type, priority, board, count(*) AS n_issues, count(*) FILTER (WHERE resolved) AS n_resolved,
  count(*) FILTER (WHERE has_pr) AS n_with_pull_request,
  {_r("round(avg(cycle_min) / 60.0, 9)", 2)} AS avg_cycle_h,
  {_r("round(quantile_cont(cycle_min, 0.5) / 60.0, 9)", 2)} AS median_cycle_h,
  {_r("round(quantile_cont(cycle_min, 0.9) / 60.0, 9)", 2)} AS p90_cycle_h
FROM r GROUP BY issue_type, priority, board
"""

REVIEW_LOAD_PER_REVIEWER_SQL = f"""
WITH r AS (
  SELECT r.*, p.author_id, e.uses_ai_tools AS ai_author FROM {_CURRENT_REVIEWS} r
  LEFT JOIN {_CURRENT_PULLS} p ON r.pr_id = p.pr_id
  LEFT JOIN engineers e ON p.author_id = e.engineer_id
  WHERE r.reviewer_id IS NOT NULL AND r.submitted_at IS NOT NULL),
g AS (
  SELECT reviewer_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month, count(*) AS reviews,
    count(DISTINCT pr_id) AS prs_reviewed, CAST(sum(coalesce(comment_count, 0)) AS BIGINT) AS comments,
    count(*) FILTER (WHERE state = 'APPROVED') AS approvals,
    count(*) FILTER (WHERE state = 'CHANGES_REQUESTED') AS changes_requested,
    count(*) FILTER (WHERE coalesce(ai_author, false)) AS ai_author_reviews
  FROM r GROUP BY reviewer_id, month),
s AS (SELECT g.*, e.squad FROM g LEFT JOIN engineers e ON g.reviewer_id = e.engineer_id)
SELECT reviewer_id, squad, month, reviews, prs_reviewed, comments, approvals, changes_requested, ai_author_reviews,
  {_r("reviews * 1.0 / sum(reviews) OVER (PARTITION BY squad, month) * 100.0", 2)} AS share_of_squad_pct
FROM s
"""

_MONTH = "date_trunc('month', strptime(CAST(time_id AS VARCHAR), '%Y%m%d'))::DATE"

BOARD_REPORT_SQL = f"""
WITH d AS (SELECT f.*, r.squad, {_MONTH} AS month, {_FAIL} AS fail FROM {_PROD} f JOIN repositories r USING (repository_id)),
u AS (SELECT scenario, month, 'squad' AS level, squad, * EXCLUDE (scenario, month, squad) FROM d
  UNION ALL SELECT scenario, month, 'organisation', NULL, * EXCLUDE (scenario, month, squad) FROM d),
g AS (SELECT scenario, month, level, squad,
  count(*) FILTER (WHERE deploy_status = 'success') / (SELECT count(*) FROM range(month, month + INTERVAL 1 MONTH, INTERVAL 1 DAY) t(x)
    WHERE isodow(x) <= 5)::DOUBLE AS deploy_freq,
  avg(lead_time_minutes) / 60.0 AS lead_time_h, avg(fail::INT) AS cfr, avg(recovery_time_minutes) FILTER (WHERE fail) / 60.0 AS mttr_h
  FROM u GROUP BY scenario, month, level, squad),
v AS (SELECT scenario, month, level, squad, unnest(['deploy_freq', 'lead_time_h', 'cfr', 'mttr_h']) AS metric,
  unnest([deploy_freq, lead_time_h, cfr, mttr_h]) AS value FROM g)
SELECT v.scenario, v.month, v.level, v.squad, v.metric, v.value,
  CASE WHEN v.value IS NULL THEN NULL WHEN v.metric = 'deploy_freq' THEN {_tier_freq("v.value")}
    WHEN v.metric = 'cfr' THEN {_tier_frac("v.value")} ELSE {_tier_hours("v.value")} END AS tier,
  (v.value - m.value) / nullif(m.value, 0) * 100 AS mom_pct, (v.value - y.value) / nullif(y.value, 0) * 100 AS yoy_pct
FROM v
LEFT JOIN v m ON m.scenario = v.scenario AND m.level = v.level AND m.squad IS NOT DISTINCT FROM v.squad AND m.metric = v.metric
  AND m.month = v.month - INTERVAL 1 MONTH
LEFT JOIN v y ON y.scenario = v.scenario AND y.level = v.level AND y.squad IS NOT DISTINCT FROM v.squad AND y.metric = v.metric
  AND y.month = v.month - INTERVAL 1 YEAR
"""

_TOTALS = """count(*) AS n_deploys, count(*) FILTER (WHERE is_failure) AS n_failures, avg(lead_time_minutes) / 60.0 AS avg_lead_time_h,
  avg(pr_review_time_minutes) / 60.0 AS avg_review_time_h"""
AUDIENCE_PUBLISH_SQL = f"""
SELECT 'executive' AS audience, scenario, squad, NULL AS repository_id, NULL AS repo_name, NULL AS deploy_id, NULL AS pr_number,
  NULL AS pr_title, NULL AS github_username, NULL AS ai_generated_pct, NULL AS deploy_status, {_TOTALS} FROM {_WIDE} GROUP BY scenario, squad
UNION ALL SELECT 'manager', scenario, squad, repository_id, repo_name, NULL, NULL, NULL, NULL, NULL, NULL, {_TOTALS}
FROM {_WIDE} GROUP BY scenario, squad, repository_id, repo_name
UNION ALL SELECT 'lead', scenario, squad, repository_id, repo_name, deploy_id, pr_number, pr_title, github_username, ai_generated_pct,
  deploy_status, 1, is_failure::INT, lead_time_minutes / 60.0, pr_review_time_minutes / 60.0 FROM {_WIDE}
"""

DASHBOARD_REFRESH_SQL = f"""
SELECT scenario, grouping(month) = 1 AS all_months, grouping(squad) = 1 AS all_squads, grouping(ai_adoption_level) = 1 AS all_levels,
  month, squad, ai_adoption_level, count(*) AS n_deploys, count(*) FILTER (WHERE deploy_status = 'success') AS n_success,
  count(*) FILTER (WHERE fail) AS n_failures, count(DISTINCT engineer_id) AS n_engineers, avg(lead_time_minutes) / 60.0 AS avg_lead_time_h,
  median(lead_time_minutes) / 60.0 AS median_lead_time_h, avg(recovery_time_minutes) FILTER (WHERE fail) / 60.0 AS avg_recovery_h
FROM (SELECT f.*, r.squad, r.ai_adoption_level, {_MONTH} AS month, {_FAIL} AS fail FROM {_PROD} f JOIN repositories r USING (repository_id))
GROUP BY scenario, CUBE (month, squad, ai_adoption_level)
"""

# Documents that can be staged, typed. The feed writes every timestamp in UTC.
_DOCUMENTS = """(SELECT event_id, _ingested_at, TRY_CAST(d->>'deploy_id' AS BIGINT) AS deploy_id, TRY_CAST(d->>'pr_id' AS BIGINT) AS pr_id,
    TRY_CAST(d->>'repository_id' AS BIGINT) AS repository_id, lower(trim(d->>'environment')) AS environment, lower(trim(d->>'status')) AS status,
    TRY_CAST(left(d->>'created_at', 19) AS TIMESTAMP) AS created_at
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS d FROM deploy_feed)
  WHERE TRY_CAST(d->>'deploy_id' AS BIGINT) IS NOT NULL AND TRY_CAST(left(d->>'created_at', 19) AS TIMESTAMP) IS NOT NULL
    AND regexp_matches(d->>'created_at', '^[0-9-]{10}T[0-9:]{8}'))"""
_STAGED = f"(SELECT * FROM {_DOCUMENTS} QUALIFY row_number() OVER (PARTITION BY deploy_id ORDER BY _ingested_at DESC, event_id DESC) = 1)"
_PULLS = """(SELECT * FROM pulls QUALIFY row_number() OVER (
    PARTITION BY pr_id ORDER BY _ingested_at DESC, merged_at IS NOT NULL DESC, closed_at IS NOT NULL DESC) = 1)"""
_REVIEWS = "(SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _ingested_at DESC) = 1)"
_COMMITS = "(SELECT * FROM commits QUALIFY row_number() OVER (PARTITION BY sha ORDER BY _ingested_at DESC) = 1)"

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH docs AS MATERIALIZED (SELECT *, date_trunc('month', created_at)::DATE AS month FROM {_DOCUMENTS}),
months AS (SELECT DISTINCT month FROM docs),
closed AS (
  SELECT m.month AS close_of, d.* FROM months m JOIN docs d ON d._ingested_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, deploy_id ORDER BY _ingested_at DESC, event_id DESC) = 1),
a AS (SELECT month, deploy_id, status FROM closed WHERE close_of = month AND environment = 'production'),
b AS (SELECT date_trunc('month', created_at)::DATE AS month, deploy_id, status FROM {_STAGED} WHERE environment = 'production'),
j AS (SELECT coalesce(a.month, b.month) AS month, a.deploy_id AS x, b.deploy_id AS y, a.status AS sx, b.status AS sy
  FROM a FULL JOIN b ON a.month = b.month AND a.deploy_id = b.deploy_id)
SELECT month, count(x) AS deploys_at_close, count(y) AS deploys_now,
  count(*) FILTER (WHERE sx IN ('failure', 'rolled_back')) AS failures_at_close,
  count(*) FILTER (WHERE sy IN ('failure', 'rolled_back')) AS failures_now,
  100.0 * failures_at_close / nullif(deploys_at_close, 0) AS cfr_at_close_pct, 100.0 * failures_now / nullif(deploys_now, 0) AS cfr_now_pct,
  count(*) FILTER (WHERE x IS NULL OR y IS NULL OR sx IS DISTINCT FROM sy) AS n_changed
FROM j GROUP BY month
"""

ISSUE_TIME_TO_MARKET_SQL = f"""
WITH i AS (SELECT * FROM issues QUALIFY row_number() OVER (
    PARTITION BY issue_key ORDER BY _ingested_at DESC, resolved_at IS NOT NULL DESC) = 1),
p AS (SELECT pr_id, regexp_extract(branch, '[A-Z][A-Z0-9]+-[0-9]+') AS issue_key FROM {_PULLS}),
g AS (SELECT i.issue_key, i.issue_type, i.status, i.created_at, count(DISTINCT p.pr_id) AS n_pulls,
    min(s.created_at) FILTER (WHERE s.created_at >= i.created_at) AS live_at
  FROM i LEFT JOIN p USING (issue_key) LEFT JOIN (SELECT * FROM {_STAGED} WHERE environment = 'production' AND status = 'success') s USING (pr_id)
  GROUP BY ALL)
SELECT issue_key, issue_type, status, n_pulls, live_at, date_diff('microsecond', created_at, live_at) / 3.6e9 AS hours_to_market,
  CASE WHEN status = 'Done' AND n_pulls > 0 AND live_at IS NULL THEN 'done_not_live'
    WHEN live_at IS NOT NULL AND status <> 'Done' THEN 'live_not_done' END AS mismatch
FROM g
"""

RELEASE_REVIEW_AUDIT_SQL = f"""
WITH r AS (SELECT p.pr_id, r.reviewer_id <> p.author_id AS other, r.submitted_at FROM {_PULLS} p JOIN {_REVIEWS} r USING (pr_id)
  WHERE upper(trim(r.state)) = 'APPROVED' AND r.submitted_at <= p.merged_at)
SELECT s.deploy_id, s.pr_id, s.created_at AS deployed_at, CASE
  WHEN p.pr_id IS NULL THEN 'no_pull_request'
  WHEN p.merged_at IS NULL OR p.merged_at > s.created_at THEN 'not_merged'
  WHEN s.pr_id NOT IN (SELECT pr_id FROM r) THEN 'not_approved'
  WHEN s.pr_id NOT IN (SELECT pr_id FROM r WHERE other) THEN 'self_approved'
  WHEN s.pr_id IN (SELECT c.pr_id FROM {_COMMITS} c JOIN {_PULLS} q USING (pr_id)
    JOIN (SELECT pr_id, max(submitted_at) AS last FROM r WHERE other GROUP BY pr_id) l USING (pr_id)
    WHERE c.committed_at > l.last AND c.committed_at <= q.merged_at) THEN 'changed_after_approval'
  ELSE 'ok' END AS finding
FROM {_STAGED} s LEFT JOIN {_PULLS} p USING (pr_id) WHERE s.environment = 'production'
"""

REVIEW_BACKLOG_SQL = f"""
WITH p AS MATERIALIZED (SELECT p.pr_id, r.squad, opened_at, least(merged_at, closed_at) AS ended, first_review
  FROM {_PULLS} p LEFT JOIN repositories r USING (repository_id)
  LEFT JOIN (SELECT pr_id, min(submitted_at) AS first_review FROM {_REVIEWS} GROUP BY pr_id) USING (pr_id)),
days AS (SELECT unnest(range(min(opened_at)::DATE, max(opened_at)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM p),
frame AS (SELECT squad, d, d + INTERVAL 1 DAY AS midnight FROM (SELECT DISTINCT squad FROM p), days)
SELECT f.squad, f.d::DATE AS date, count(pr_id) AS open_pulls,
  count(pr_id) FILTER (WHERE first_review IS NULL OR first_review >= midnight) AS unreviewed_pulls,
  avg(date_diff('microsecond', opened_at, midnight)) / 8.64e10 AS avg_age_days
FROM frame f LEFT JOIN p ON p.squad IS NOT DISTINCT FROM f.squad AND opened_at < midnight AND (ended IS NULL OR ended >= midnight)
GROUP BY f.squad, f.d
"""

FAILURE_TRIAGE_SQL = f"""
SELECT scenario, {_MONTH} AS month, squad, CAST(row_number() OVER (PARTITION BY scenario, {_MONTH}, squad ORDER BY
    CASE criticality_level WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 WHEN 'low' THEN 4 ELSE 5 END,
    ai_generated_pct DESC NULLS LAST, deploy_id) AS INTEGER) AS position,
  deploy_id, pr_number, pr_title, repo_name, criticality_level, github_username, ai_generated_pct,
  pr_review_time_minutes / 60.0 AS review_time_h, num_comments_review, num_revisions_requested, deploy_status
FROM {_WIDE} WHERE is_failure
"""

ADOPTION_EFFECT_VS_CONTROL_SQL = f"""
WITH d AS (SELECT f.scenario, f.repository_id, r.ai_adoption_level <> 'none' AS adopts, time_id >= 20250301 AS after,
    unnest(['lead_time_h', 'review_time_h', 'cfr_pct', 'mttr_h']) AS metric,
    unnest([lead_time_minutes / 60.0, pr_review_time_minutes / 60.0, 100.0 * {_FAIL}::INT,
      CASE WHEN {_FAIL} THEN recovery_time_minutes / 60.0 END]) AS value
  FROM {_PROD} f JOIN repositories r USING (repository_id)),
c AS (SELECT scenario, metric, adopts, avg(value) FILTER (WHERE after) - avg(value) FILTER (WHERE NOT after) AS change
  FROM d GROUP BY scenario, metric, adopts, repository_id)
SELECT scenario, metric, count(change) FILTER (WHERE adopts) AS n_adopters, count(change) FILTER (WHERE NOT adopts) AS n_controls,
  avg(change) FILTER (WHERE adopts) AS adopter_change, avg(change) FILTER (WHERE NOT adopts) AS control_change,
  adopter_change - control_change AS effect,
  sqrt(var_samp(change) FILTER (WHERE adopts) / n_adopters + var_samp(change) FILTER (WHERE NOT adopts) / n_controls) AS standard_error
FROM c GROUP BY scenario, metric
"""

_BALANCE = "(n / 30.0) * (1 / lead) / nullif(fails / n::DOUBLE * recovery, 0)"
BALANCE_SCORE_STATUS_SQL = f"""
WITH g AS (SELECT scenario, CAST(year(timestamp_deploy) AS INTEGER) AS year, CAST(month(timestamp_deploy) AS INTEGER) AS month_number,
    count(*) AS n, avg(lead_time_minutes) / 60.0 AS lead, count(*) FILTER (WHERE {_FAIL}) AS fails,
    avg(recovery_time_minutes) FILTER (WHERE is_rollback) / 60.0 AS recovery FROM {_PROD} GROUP BY ALL)
SELECT scenario, year, month_number, {_r(_BALANCE, 2)} AS dora_balance_score,
  CASE WHEN {_BALANCE} > 2 THEN 'excellent' WHEN {_BALANCE} >= 1 THEN 'healthy' WHEN {_BALANCE} >= 0.5 THEN 'attention'
    WHEN {_BALANCE} < 0.5 THEN 'critical' END AS status
FROM g
"""


def _weekdays(first: str, last: str) -> str:
    return f"(SELECT count(*) FROM range({first}, {last} + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x) WHERE isodow(x) <= 5)::DOUBLE"


def _kpis(rows: str, weekdays: str) -> str:
    """The four KPIs as a list; a mean over no values is 0."""
    return f"""[count(*) FILTER (WHERE {rows} AND deploy_status = 'success') / {weekdays},
      coalesce(avg(lead_time_minutes) FILTER (WHERE {rows}) / 60.0, 0), coalesce(100.0 * avg(is_failure::INT) FILTER (WHERE {rows}), 0),
      coalesce(avg(recovery_time_minutes) FILTER (WHERE {rows} AND is_failure) / 60.0, 0)]"""


_KPI_NAMES = "['deploy_freq', 'lead_time_h', 'cfr_pct', 'mttr_h']"
MONTHLY_TREND_SQL = f"""
SELECT scenario, month, unnest({_KPI_NAMES}) AS metric, unnest(k) AS value FROM (
  SELECT scenario, month, {_kpis("true", _weekdays("month", "last_day(month)"))} AS k
  FROM (SELECT *, date_trunc('month', date_full)::DATE AS month FROM {_WIDE}) GROUP BY scenario, month)
"""


def _between(first: str, last: str) -> str:
    return _kpis(f"date_full BETWEEN DATE '{first}' AND DATE '{last}'", _weekdays(f"DATE '{first}'", f"DATE '{last}'"))


KPI_SCORECARD_SQL = f"""
WITH k AS (SELECT scenario, unnest({_KPI_NAMES}) AS metric, unnest(v) AS value, unnest(a) AS pre, unnest(b) AS post FROM (
  SELECT scenario, {_between('2024-07-01', '2025-12-31')} AS v, {_between('2024-07-01', '2025-02-28')} AS a,
    {_between('2025-03-01', '2025-12-31')} AS b FROM {_WIDE} GROUP BY scenario))
SELECT scenario, metric, value, CASE metric WHEN 'deploy_freq' THEN {_tier_freq("value")} WHEN 'cfr_pct' THEN {_tier_frac("value / 100")}
    ELSE {_tier_hours("value")} END AS tier, pre, post, (post - pre) / nullif(pre, 0) * 100 AS delta_pct,
  CASE WHEN metric = 'deploy_freq' THEN delta_pct > 0 ELSE delta_pct < 0 END AS improved
FROM k
"""

_SQUAD_MONTHS = f"""(SELECT scenario, squad, date_trunc('month', date_full)::DATE AS month, 100.0 * avg(is_failure::INT) AS cfr,
    avg(recovery_time_minutes) FILTER (WHERE is_failure) / 60.0 AS mttr, avg(lead_time_minutes) / 60.0 AS lead FROM {_WIDE} GROUP BY ALL)"""
THRESHOLD_ALERTS_SQL = f"""
SELECT scenario, squad, month, 'cfr' AS alert, cfr AS value FROM {_SQUAD_MONTHS} WHERE cfr > 10
UNION ALL SELECT scenario, squad, month, 'mttr', mttr FROM {_SQUAD_MONTHS} WHERE mttr > 2
"""
TREND_DIVERGENCE_SQL = f"""
WITH g AS MATERIALIZED (SELECT * FROM {_SQUAD_MONTHS}),
j AS (SELECT a.*, b.cfr AS cfr_before, b.lead AS lead_before FROM g a JOIN g b
  ON a.scenario = b.scenario AND a.squad IS NOT DISTINCT FROM b.squad AND b.month = a.month - INTERVAL 1 MONTH)
SELECT scenario, squad, month, 'cfr_crossed' AS flag FROM j WHERE cfr > 10 AND cfr_before <= 10
UNION ALL SELECT scenario, squad, month, 'speed_vs_stability' FROM j WHERE lead < lead_before AND cfr > cfr_before
"""

AI_CORRELATION_SQL = f"""
SELECT scenario, measure, count(*) AS n_pairs, CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson_r
FROM (SELECT scenario, ai_generated_pct AS x, unnest(['lead_time', 'review_time', 'failure']) AS measure,
    unnest([lead_time_minutes, pr_review_time_minutes, {_FAIL}::INT]) AS y FROM {_PROD})
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY scenario, measure
"""

DEPLOY_ENRICHMENT_SQL = f"""
SELECT deploy_id, CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS time_id, status AS deploy_status,
  created_at >= DATE '2025-03-01' AND coalesce(ai_adoption_level <> 'none', false) AS is_ai_exposed,
  isodow(created_at) = 5 AND hour(created_at) >= 17 AS is_friday_evening
FROM {_STAGED} LEFT JOIN repositories USING (repository_id)
"""

# Every document with its fields typed; null where the payload is no JSON object.
_TYPED = """(SELECT event_id, _ingested_at, d IS NOT NULL AS parsed, TRY_CAST(d->>'deploy_id' AS BIGINT) AS deploy_id,
    TRY_CAST(d->>'pr_id' AS BIGINT) AS pr_id, TRY_CAST(d->>'repository_id' AS BIGINT) AS repository_id,
    TRY_CAST(d->>'creator_id' AS BIGINT) AS creator_id, lower(trim(d->>'environment')) AS environment, lower(trim(d->>'status')) AS status,
    d->>'trigger' AS trigger, CASE WHEN regexp_matches(d->>'created_at', '^[0-9-]{10}T[0-9:]{8}')
      THEN TRY_CAST(left(d->>'created_at', 19) AS TIMESTAMP) END AS created_at
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS d FROM deploy_feed))"""
STAGE_TYPED_SQL = f"SELECT * EXCLUDE (parsed) FROM {_TYPED}"
STAGE_REJECT_INVALID_SQL = f"""
SELECT event_id, deploy_id, len(reasons) = 0 AS is_valid, reasons FROM (
  SELECT event_id, deploy_id, CASE WHEN NOT parsed THEN ['unparseable_json'] ELSE list_filter([
      CASE WHEN deploy_id IS NULL THEN 'missing_deploy_id' END, CASE WHEN created_at IS NULL THEN 'bad_created_at' END,
      CASE WHEN environment IN ('production', 'staging', 'canary') THEN NULL ELSE 'unknown_environment' END,
      CASE WHEN status IN ('success', 'failure', 'rolled_back', 'partial', 'in_progress') THEN NULL ELSE 'unknown_status' END],
    lambda x: x IS NOT NULL) END AS reasons
  FROM {_TYPED})
"""


def _broken(table: str, column: str, rule: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations FROM {table} WHERE {condition}"


QUALITY_COLUMN_RULES_SQL = " UNION ALL ".join([
    *(_broken(t, c, "not_null", f"{c} IS NULL") for t, c in (
        ("pulls", "author_id"), ("commits", "author_id"), ("reviews", "submitted_at"), ("issues", "assignee_id"))),
    *(f"SELECT '{t}', '{c}', 'unique', count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)" for t, c in (
        ("repositories", "repository_id"), ("engineers", "engineer_id"))),
    _broken("pulls", "state", "accepted", "state NOT IN ('open', 'closed', 'merged')"),
    _broken("reviews", "state", "accepted", "state NOT IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED', 'DISMISSED')"),
    _broken("issues", "priority", "accepted", "priority NOT IN ('Highest', 'High', 'Medium', 'Low', 'Lowest')"),
    _broken("commits", "lines_added", "range", "lines_added < 0"),
    _broken("assistant_usage", "lines_accepted", "range", "lines_accepted > lines_suggested"),
])

QUALITY_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, max(_ingested_at) AS last_ingested_at,
    date_diff('microsecond', max(_ingested_at), TIMESTAMP '2026-01-02') / 3.6e9 AS age_hours,
    coalesce(max(_ingested_at) < TIMESTAMP '2025-12-31 22:00:00', true) AS stale FROM {feed}"""
    for feed in ("pulls", "commits", "reviews", "deploy_feed", "issues", "assistant_usage"))

LEAD_TIME_BREAKDOWN_SQL = f"""
WITH p AS (SELECT pr_id, opened_at AS m3 FROM {_PULLS} WHERE state = 'merged'),
m AS (SELECT p.*,
    (SELECT min(committed_at) FROM {_COMMITS} c WHERE c.pr_id = p.pr_id) AS m1,
    (SELECT max(committed_at) FROM {_COMMITS} c WHERE c.pr_id = p.pr_id AND committed_at <= p.m3) AS m2,
    (SELECT min(submitted_at) FROM {_REVIEWS} r WHERE r.pr_id = p.pr_id) AS m4,
    (SELECT max(submitted_at) FROM {_REVIEWS} r WHERE r.pr_id = p.pr_id AND upper(trim(state)) = 'APPROVED') AS m5,
    (SELECT min(created_at) FROM {_STAGED} s WHERE s.pr_id = p.pr_id AND environment = 'production') AS m6 FROM p),
g AS (SELECT phase, count(minutes) AS n_pulls, avg(minutes) AS avg_minutes FROM (
  SELECT unnest(['coding', 'pr_creation', 'review_wait', 'revisions', 'delivery']) AS phase,
    unnest([date_diff('microsecond', m1, m2), date_diff('microsecond', m2, m3), date_diff('microsecond', m3, m4),
      date_diff('microsecond', m4, m5), date_diff('microsecond', m5, m6)]) / 6e7 AS minutes FROM m) GROUP BY phase)
SELECT *, avg_minutes / sum(avg_minutes) OVER () AS share FROM g
"""

_RECOVERY = f"""(SELECT f.*, (SELECT min(created_at) FROM {_STAGED} s WHERE s.environment = 'production' AND s.status = 'success'
    AND s.repository_id = f.repository_id AND s.created_at > f.created_at) AS restored_at
  FROM {_STAGED} f WHERE environment = 'production' AND status IN ('failure', 'rolled_back') AND repository_id IS NOT NULL)"""

OPEN_OUTAGE_ALERTS_SQL = f"""
SELECT deploy_id, repository_id, created_at AS failed_at, created_at + INTERVAL 2 HOUR AS alert_at, restored_at FROM {_RECOVERY}
WHERE coalesce(restored_at, (SELECT max(created_at) FROM {_STAGED})) > created_at + INTERVAL 2 HOUR
"""

OUTAGE_DURATION_ESTIMATE_SQL = f"""
WITH o AS (SELECT scenario, criticality_level, CASE WHEN time_id < 20250301 THEN 'pre' ELSE 'post' END AS period, recovery_time_minutes AS done,
    coalesce(recovery_time_minutes, date_diff('microsecond', timestamp_deploy, (SELECT max(timestamp_deploy) FROM deploy_facts)) / 6e7) AS lasted
  FROM {_PROD} JOIN repositories USING (repository_id) WHERE {_FAIL}),
g AS (SELECT scenario, criticality_level, period, count(*) AS n_outages, count(*) FILTER (WHERE done IS NULL) AS n_open
  FROM o WHERE lasted IS NOT NULL GROUP BY ALL),
ends AS (SELECT scenario, criticality_level, period, done, count(*) AS d FROM o WHERE done IS NOT NULL GROUP BY ALL),
steps AS (SELECT e.*, 1 - d / (SELECT count(*) FROM o WHERE o.scenario = e.scenario AND o.criticality_level IS NOT DISTINCT FROM e.criticality_level
    AND o.period = e.period AND o.lasted >= e.done) AS factor FROM ends e),
curve AS (SELECT e.*, (SELECT product(factor) FROM steps s WHERE s.scenario = e.scenario AND s.period = e.period
    AND s.criticality_level IS NOT DISTINCT FROM e.criticality_level AND s.done <= e.done) AS down FROM steps e)
SELECT g.*, coalesce(min(down) FILTER (WHERE done <= 60), 1) AS down_after_1h, coalesce(min(down) FILTER (WHERE done <= 1440), 1) AS down_after_24h,
  coalesce(min(down) FILTER (WHERE done <= 10080), 1) AS down_after_168h, min(done) FILTER (WHERE down <= 0.5 + 1e-9) / 60.0 AS median_h
FROM g LEFT JOIN curve c ON c.scenario = g.scenario AND c.period = g.period AND c.criticality_level IS NOT DISTINCT FROM g.criticality_level GROUP BY ALL
"""

_CIRCUMSTANCES = f"""(SELECT scenario, {_FAIL} AS failed, list_filter([
    'ai_adoption_level=' || ai_adoption_level, 'ai_band=' || {_BAND}, 'criticality_level=' || criticality_level, 'deploy_trigger=' || deploy_trigger,
    'friday_evening=' || CASE WHEN isodow(timestamp_deploy) = 5 AND hour(timestamp_deploy) >= 17 THEN 'yes' WHEN timestamp_deploy IS NOT NULL THEN 'no' END,
    'seniority_level=' || seniority_level, 'service_type=' || service_type, 'tech_stack=' || tech_stack], lambda x: x IS NOT NULL) AS items
  FROM {_PROD} JOIN repositories USING (repository_id) JOIN engineers USING (engineer_id))"""

FAILURE_PATTERNS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS i, * FROM {_CIRCUMSTANCES}),
q AS (SELECT scenario, count(*) AS all_, avg(failed::INT) AS q FROM d GROUP BY scenario),
one AS (SELECT i, scenario, failed, unnest(items) AS item FROM d),
found AS (
  SELECT scenario, [item] AS items, count(*) AS n, sum(failed::INT) AS f FROM one GROUP BY ALL
  UNION ALL SELECT a.scenario, [a.item, b.item], count(*), sum(a.failed::INT) FROM one a JOIN one b ON a.i = b.i AND a.item < b.item GROUP BY ALL
  UNION ALL SELECT a.scenario, [a.item, b.item, c.item], count(*), sum(a.failed::INT)
    FROM one a JOIN one b ON a.i = b.i AND a.item < b.item JOIN one c ON a.i = c.i AND b.item < c.item GROUP BY ALL),
risky AS (SELECT *, f - n * q AS excess FROM found JOIN q USING (scenario) WHERE n >= 0.01 * all_ AND f - n * q > 3 * sqrt(n * q * (1 - q)))
SELECT scenario, array_to_string(items, ' & ') AS pattern, n AS n_deploys, f::BIGINT AS n_failures, f / n AS failure_rate, excess AS excess_failures FROM risky r
WHERE NOT EXISTS (SELECT * FROM found p WHERE p.scenario = r.scenario AND len(p.items) < len(r.items) AND list_has_all(r.items, p.items) AND p.f / p.n >= r.f / r.n)
"""

REVIEW_LOOP_FLOW_SQL = f"""
WITH p AS (SELECT *, CASE WHEN opened_at < TIMESTAMP '2025-03-01' THEN 'pre' ELSE 'post' END AS period FROM {_PULLS}),
e AS (SELECT pr_id, opened_at AS t, 0 AS k, 'opened' AS event FROM p
  UNION ALL SELECT pr_id, committed_at, 1, 'commit' FROM {_COMMITS}
  UNION ALL SELECT pr_id, submitted_at, 2, lower(trim(state)) FROM {_REVIEWS} WHERE submitted_at IS NOT NULL
  UNION ALL SELECT pr_id, merged_at, 3, 'merged' FROM p WHERE merged_at IS NOT NULL
  UNION ALL SELECT pr_id, closed_at, 4, 'closed' FROM p WHERE closed_at IS NOT NULL AND merged_at IS NULL),
s AS (SELECT period, pr_id, event AS from_event, coalesce(lead(event) OVER w, 'end') AS to_event, date_diff('microsecond', t, lead(t) OVER w) / 3.6e9 AS h
  FROM e JOIN p USING (pr_id) WINDOW w AS (PARTITION BY pr_id ORDER BY t, k, event))
SELECT period, from_event, to_event, count(*) AS n_steps, count(DISTINCT pr_id) AS n_pulls, avg(h) AS avg_hours, median(h) AS median_hours FROM s GROUP BY ALL
"""

AI_TIME_BALANCE_SQL = f"""
WITH p AS (SELECT pr_id, squad, opened_at, merged_at, opened_at::DATE >= coalesce(adoption_date, DATE '2025-03-01') AS after
  FROM {_PULLS} JOIN repositories USING (repository_id) WHERE merged_at IS NOT NULL AND ai_adoption_level <> 'none'),
d AS (SELECT s.pr_id, s.deploy_id, s.created_at AS live, CASE WHEN s.status IN ('failure', 'rolled_back') THEN r.restored_at ELSE s.created_at END AS working
  FROM {_STAGED} s LEFT JOIN {_RECOVERY} r ON r.deploy_id = s.deploy_id WHERE s.environment = 'production' AND coalesce(s.status, '') <> 'in_progress'),
f AS (SELECT p.*, d.live, d.working FROM p JOIN d ON d.pr_id = p.pr_id AND live >= merged_at QUALIFY row_number() OVER (PARTITION BY p.pr_id ORDER BY live, deploy_id) = 1),
t AS (SELECT *, least((SELECT min(committed_at) FROM {_COMMITS} c WHERE c.pr_id = f.pr_id), opened_at) AS begun,
    coalesce((SELECT min(submitted_at) FROM {_REVIEWS} r WHERE r.pr_id = f.pr_id AND submitted_at BETWEEN opened_at AND merged_at), merged_at) AS seen
  FROM f WHERE working IS NOT NULL),
h AS (SELECT squad, after, unnest(['coding', 'review_wait', 'revisions', 'delivery', 'recovery', 'total']) AS phase,
    unnest([date_diff('microsecond', begun, opened_at), date_diff('microsecond', opened_at, seen), date_diff('microsecond', seen, merged_at),
      date_diff('microsecond', merged_at, live), date_diff('microsecond', live, working), date_diff('microsecond', begun, working)]) / 3.6e9 AS h FROM t)
SELECT squad, phase, count(*) FILTER (WHERE NOT after) AS n_before, count(*) FILTER (WHERE after) AS n_after,
  avg(h) FILTER (WHERE NOT after) AS avg_h_before, avg(h) FILTER (WHERE after) AS avg_h_after, avg_h_after - avg_h_before AS change_h FROM h GROUP BY ALL
"""

PULL_TEXT_SEARCH_SQL = r"""
WITH t AS (SELECT pr_id, title, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+') AS words FROM (
    SELECT * FROM pulls QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY _ingested_at DESC, merged_at IS NOT NULL DESC) = 1) WHERE title IS NOT NULL),
a AS (SELECT count(*) AS titles, avg(len(words)) AS mean_length FROM t),
asked AS (SELECT phrase, unnest(string_split(phrase, ' ')) AS word FROM (SELECT unnest(['checkout timeout', 'refund webhook retry', 'configuração']) AS phrase)),
hits AS (SELECT word, pr_id, len(words) AS l, len(list_filter(words, lambda w: w = word)) AS f FROM t JOIN (SELECT DISTINCT word FROM asked) ON list_contains(words, word)),
k AS (SELECT word, count(*) AS n FROM hits GROUP BY word),
s AS (SELECT phrase, pr_id, sum(ln(1 + (titles - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * l / mean_length))) AS score
  FROM asked JOIN hits USING (word) JOIN k USING (word), a GROUP BY ALL)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY round(score, 6) DESC, pr_id))::INT AS position, pr_id, title, score
FROM s JOIN t USING (pr_id) QUALIFY position <= 20
"""

RAW_FIELD_CHANGES_SQL = """
WITH d AS (SELECT _ingested_at::DATE AS day, payload::JSON AS j FROM deploy_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
days AS (SELECT day, count(*) AS n_documents, lag(day) OVER (ORDER BY day) AS previous FROM d GROUP BY day),
f AS (SELECT day, field, CASE json_type(j, '$."' || field || '"') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type FROM (SELECT day, j, unnest(json_keys(j)) AS field FROM d)),
g AS (SELECT day, field, count(*) AS n, coalesce(string_agg(DISTINCT type, ',' ORDER BY type), '') AS types FROM f GROUP BY ALL),
c AS (SELECT g.*, CASE WHEN NOT EXISTS (SELECT * FROM g e WHERE e.field = g.field AND e.day < g.day) THEN 'new'
    WHEN EXISTS (SELECT * FROM f e WHERE e.field = g.field AND e.day < g.day AND e.type IS NOT NULL)
      AND EXISTS (SELECT * FROM f n WHERE n.field = g.field AND n.day = g.day AND n.type IS NOT NULL
        AND NOT EXISTS (SELECT * FROM f e WHERE e.field = n.field AND e.type = n.type AND e.day < n.day)) THEN 'retyped' END AS change FROM g)
SELECT day AS ingest_date, field, change, types, n_documents, n AS n_with_field FROM c JOIN days USING (day) WHERE change IS NOT NULL
UNION ALL SELECT days.day, p.field, 'missing', '', n_documents, 0 FROM days JOIN g p ON p.day = days.previous
  WHERE NOT EXISTS (SELECT * FROM g WHERE g.day = days.day AND g.field = p.field)
"""

KPI_PERIOD_OVER_PERIOD_SQL = f"""
WITH m AS (SELECT scenario, unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month FROM (SELECT DISTINCT scenario FROM deploy_facts)),
p AS (SELECT *, date_trunc('month', timestamp_deploy)::DATE AS month, {_FAIL} AS failed FROM {_PROD}),
k AS (SELECT m.scenario, m.month, count(deploy_id)::DOUBLE AS n_deploys, 100 * avg(failed::INT) AS cfr_pct, avg(lead_time_minutes) / 60 AS lead_time_h,
    avg(recovery_time_minutes) FILTER (WHERE failed) / 60 AS mttr_h FROM m LEFT JOIN p ON p.scenario = m.scenario AND p.month = m.month GROUP BY ALL),
l AS (SELECT scenario, month, unnest(['n_deploys', 'cfr_pct', 'lead_time_h', 'mttr_h']) AS metric, unnest([n_deploys, cfr_pct, lead_time_h, mttr_h]) AS value FROM k)
SELECT *, lag(value) OVER w AS previous, (value - lag(value) OVER w) / nullif(lag(value) OVER w, 0) * 100 AS delta_pct
FROM l WINDOW w AS (PARTITION BY scenario, metric ORDER BY month)
"""

METRICS_BY_TIME_GRAIN_SQL = f"""
WITH p AS (SELECT *, timestamp_deploy::DATE AS d, {_FAIL} AS failed FROM {_PROD}),
g AS (SELECT scenario, failed, lead_time_minutes, unnest(['day', 'week', 'sprint', 'month', 'quarter']) AS grain, unnest([d, date_trunc('week', d)::DATE,
    (date_trunc('year', d) + to_days((((dayofyear(d) - 1) // 14) * 14)::INT))::DATE, date_trunc('month', d)::DATE, date_trunc('quarter', d)::DATE]) AS period_start FROM p)
SELECT scenario, grain, period_start, count(*) AS n_deploys, count(*) FILTER (WHERE failed) AS n_failures, 100 * avg(failed::INT) AS cfr_pct,
  avg(lead_time_minutes) / 60 AS avg_lead_time_h FROM g GROUP BY ALL
"""

ADOPTION_VERDICT_SQL = f"""
WITH s AS (SELECT scenario, squad, avg(lead_time_minutes) FILTER (WHERE NOT post) AS l0, avg(lead_time_minutes) FILTER (WHERE post) AS l1,
    avg(pr_review_time_minutes) FILTER (WHERE NOT post) AS r0, avg(pr_review_time_minutes) FILTER (WHERE post) AS r1,
    100 * avg(is_failure::INT) FILTER (WHERE NOT post) AS f0, 100 * avg(is_failure::INT) FILTER (WHERE post) AS f1
  FROM (SELECT *, date_full >= DATE '2025-03-01' AS post FROM {_WIDE}) GROUP BY ALL),
c AS (SELECT scenario, squad, (l1 - l0) / nullif(l0, 0) * 100 AS lead, (r1 - r0) / nullif(r0, 0) * 100 AS review, f1 - f0 AS cfr FROM s),
k AS (SELECT scenario, squad, CASE WHEN ok THEN lead END AS lead, CASE WHEN ok THEN review END AS review, CASE WHEN ok THEN cfr END AS cfr
  FROM (SELECT *, lead IS NOT NULL AND review IS NOT NULL AND cfr IS NOT NULL AS ok FROM c))
SELECT scenario, squad, lead AS lead_change_pct, review AS review_change_pct, cfr AS cfr_change_pts,
  CASE WHEN lead IS NULL THEN NULL WHEN NOT (lead < -10 AND cfr <= 2) THEN 'toxic' WHEN review BETWEEN -10 AND 10 THEN 'healthy' ELSE 'bottleneck' END AS verdict_tree,
  CASE WHEN lead IS NULL THEN NULL WHEN cfr > 2 THEN 'toxic' WHEN review > 10 THEN 'bottleneck' WHEN lead < -10 THEN 'healthy' ELSE 'unchanged' END AS verdict_profile
FROM k
"""

PULL_REQUEST_SEARCH_SQL = f"""
SELECT (row_number() OVER (ORDER BY timestamp_deploy DESC, deploy_id))::INT AS position, deploy_id, pr_number, pr_title, repo_name, timestamp_deploy
FROM {_WIDE} WHERE scenario = 'b' AND contains(lower(pr_title), 'cache') AND lines_added BETWEEN 10 AND 500 AND pr_review_time_minutes BETWEEN 60 AND 1440
QUALIFY position BETWEEN 21 AND 40
"""


ORACLE_SQL = {
    "kpi_period_over_period": KPI_PERIOD_OVER_PERIOD_SQL,
    "metrics_by_time_grain": METRICS_BY_TIME_GRAIN_SQL,
    "adoption_verdict": ADOPTION_VERDICT_SQL,
    "pull_request_search": PULL_REQUEST_SEARCH_SQL,
    "open_outage_alerts": OPEN_OUTAGE_ALERTS_SQL,
    "outage_duration_estimate": OUTAGE_DURATION_ESTIMATE_SQL,
    "failure_patterns": FAILURE_PATTERNS_SQL,
    "review_loop_flow": REVIEW_LOOP_FLOW_SQL,
    "ai_time_balance": AI_TIME_BALANCE_SQL,
    "pull_text_search": PULL_TEXT_SEARCH_SQL,
    "balance_score_status": BALANCE_SCORE_STATUS_SQL,
    "threshold_alerts": THRESHOLD_ALERTS_SQL,
    "trend_divergence": TREND_DIVERGENCE_SQL,
    "ai_correlation": AI_CORRELATION_SQL,
    "deploy_enrichment": DEPLOY_ENRICHMENT_SQL,
    "stage_typed": STAGE_TYPED_SQL,
    "stage_reject_invalid": STAGE_REJECT_INVALID_SQL,
    "quality_column_rules": QUALITY_COLUMN_RULES_SQL,
    "quality_freshness": QUALITY_FRESHNESS_SQL,
    "lead_time_breakdown": LEAD_TIME_BREAKDOWN_SQL,
    "board_report": BOARD_REPORT_SQL,
    "audience_publish": AUDIENCE_PUBLISH_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
    "month_close_restatement": MONTH_CLOSE_RESTATEMENT_SQL,
    "issue_time_to_market": ISSUE_TIME_TO_MARKET_SQL,
    "release_review_audit": RELEASE_REVIEW_AUDIT_SQL,
    "review_backlog": REVIEW_BACKLOG_SQL,
    "failure_triage": FAILURE_TRIAGE_SQL,
    "adoption_effect_vs_control": ADOPTION_EFFECT_VS_CONTROL_SQL,
    "deployment_frequency": DEPLOYMENT_FREQUENCY_SQL,
    "lead_time": LEAD_TIME_SQL,
    "change_failure_rate": CHANGE_FAILURE_RATE_SQL,
    "time_to_recovery": TIME_TO_RECOVERY_SQL,
    "ai_impact": AI_IMPACT_SQL,
    "balance_score": BALANCE_SCORE_SQL,
    "balance_score_rollbacks": BALANCE_SCORE_ROLLBACKS_SQL,
    "failure_flags": FAILURE_FLAGS_SQL,
    "ai_band": AI_BAND_SQL,
    "ai_band_right_closed": AI_BAND_RIGHT_CLOSED_SQL,
    "dora_classify": DORA_CLASSIFY_SQL,
    "weekly_deployment_frequency": WEEKLY_DEPLOYMENT_FREQUENCY_SQL,
    "lead_time_by_squad_adoption": LEAD_TIME_BY_SQUAD_ADOPTION_SQL,
    "monthly_cfr_by_ai_band": MONTHLY_CFR_BY_AI_BAND_SQL,
    "mttr_by_repository": MTTR_BY_REPOSITORY_SQL,
    "ai_impact_rollbacks": AI_IMPACT_ROLLBACKS_SQL,
    "deploys_wide": DEPLOYS_WIDE_SQL,
    "squad_success_share": SQUAD_SUCCESS_SHARE_SQL,
    "audience_views": AUDIENCE_VIEWS_SQL,
    "slice_filter": SLICE_FILTER_SQL,
    "period_presets": PERIOD_PRESETS_SQL,
    "failure_by_time_slot": FAILURE_BY_TIME_SLOT_SQL,
    "failure_cost": FAILURE_COST_SQL,
    "delivery_roi": DELIVERY_ROI_SQL,
    "before_after_own_adoption": BEFORE_AFTER_OWN_ADOPTION_SQL,
    "review_load_by_ai_share": REVIEW_LOAD_BY_AI_SHARE_SQL,
    "metrics_by_segment": METRICS_BY_SEGMENT_SQL,
    "business_days": BUSINESS_DAYS_SQL,
    "cascading_repo_options": CASCADING_REPO_OPTIONS_SQL,
    "classify_criticality": CLASSIFY_CRITICALITY_SQL,
    "repository_dimension": REPOSITORY_DIMENSION_SQL,
    "load_row_counts": LOAD_ROW_COUNTS_SQL,
    "stage_deduplicate": STAGE_DEDUPLICATE_SQL,
    "derive_change_volume": DERIVE_CHANGE_VOLUME_SQL,
    "active_contributors": ACTIVE_CONTRIBUTORS_SQL,
    "assistant_usage_summary": ASSISTANT_USAGE_SUMMARY_SQL,
    "raw_retention": RAW_RETENTION_SQL,
    "quality_relationships": QUALITY_RELATIONSHIPS_SQL,
    "key_constraint_check": KEY_CONSTRAINT_CHECK_SQL,
    "sprint_carryover": SPRINT_CARRYOVER_SQL,
    "reviewer_turnaround": REVIEWER_TURNAROUND_SQL,
    "review_load_per_reviewer": REVIEW_LOAD_PER_REVIEWER_SQL,
    "issue_cycle_time": ISSUE_CYCLE_TIME_SQL,
    "review_wait_after_push": REVIEW_WAIT_AFTER_PUSH_SQL,
    "engineer_ai_usage_vs_speed": ENGINEER_AI_USAGE_VS_SPEED_SQL,
    "board_sprint_delivery": BOARD_SPRINT_DELIVERY_SQL,
}
