"""Derivations from raw feeds checked against straightforward pandas versions.

The inputs are the odd tables (nulls, repeated rows, repeated keys); the
pandas versions loop or merge the obvious way, with no shared code.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.operators import calendar as cal
from deployscope.operators import derive as D
from deployscope.operators import dimensions as dims
from deployscope.operators import staging as S
from deployscope.operators.latest import latest_per_key, top_k_per_group
from deployscope.plans import elt, pipeline
from deployscope.sources.tables import read_table
from tests.conftest import data_root

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})$")


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def pdf(spark, base, name) -> pd.DataFrame:
    return read_table(spark, base, name).toPandas()


def staged_by_hand(feed: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in feed.to_dict("records"):
        try:
            doc = json.loads(r["payload"])
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or doc.get("deploy_id") is None:
            continue
        m = ISO.match(str(doc.get("created_at") or ""))
        if not m:
            continue
        ts = pd.Timestamp(m.group(1))
        off = m.group(3)
        if off not in ("Z", "+00:00"):
            sign = -1 if off[0] == "-" else 1
            ts -= sign * pd.Timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
        env = doc.get("environment")
        status = doc.get("status")
        rows.append({
            "event_id": r["event_id"], "_ingested_at": r["_ingested_at"], "deploy_id": int(doc["deploy_id"]),
            "pr_id": doc.get("pr_id"), "repository_id": doc.get("repository_id"),
            "environment": env.strip().lower() if isinstance(env, str) else None,
            "status": status.strip().lower() if isinstance(status, str) else None, "created_at": ts,
        })
    df = pd.DataFrame(rows).sort_values(["deploy_id", "_ingested_at", "event_id"])
    return df.groupby("deploy_id").tail(1).set_index("deploy_id")


def test_staged_deploys(spark, odd):
    want = staged_by_hand(pdf(spark, odd, "deploy_feed"))
    got = S.staged_deploys(read_table(spark, odd, "deploy_feed")).toPandas().set_index("deploy_id")
    assert sorted(got.index) == sorted(want.index)
    assert (got.loc[want.index, "event_id"] == want["event_id"]).all()
    assert (got.loc[want.index, "created_at"] == want["created_at"]).all()


def test_recovery_time(spark, odd):
    st = staged_by_hand(pdf(spark, odd, "deploy_feed")).reset_index()
    ok = st[st.status == "success"]
    want = {}
    for r in st.itertuples():
        if r.status not in ("failure", "rolled_back") or pd.isna(r.repository_id) or r.environment is None:
            want[r.deploy_id] = None
            continue
        later = ok[(ok.repository_id == r.repository_id) & (ok.environment == r.environment) & (ok.created_at > r.created_at)]
        want[r.deploy_id] = None if later.empty else later.created_at.min()
    got = D.derive_recovery_time(S.staged_deploys(read_table(spark, odd, "deploy_feed"))).toPandas()
    got_map = {r.deploy_id: (None if pd.isna(r.restored_at) else r.restored_at) for r in got.itertuples()}
    assert got_map == want
    with_time = got.dropna(subset=["restored_at"])
    assert (with_time.recovery_time_minutes >= 0).all()


def test_recovery_time_of_odd_deploys(spark):
    at = dt.datetime
    noon, late = at(2025, 3, 1, 12), at(2025, 3, 1, 23, 59, 59)
    rows = [
        (1, 1, "production", "failure", noon), (2, 1, "production", "success", noon),  # a success at the same time is none
        (3, 1, "production", "success", late), (4, 1, "production", "rolled_back", late), (4, 1, "production", "rolled_back", late),
        (5, 1, "production", None, at(2025, 6, 1)), (6, 1, "production", "success", at(2025, 9, 1)), (7, 1, "staging", "failure", noon),
        (8, None, "production", "failure", noon), (9, None, "production", "success", late), (10, 1, None, "failure", noon),
        (11, 1, None, "success", late), (12, 1, "production", "failure", None), (13, 1, "production", "success", None)]
    staged = spark.createDataFrame(rows, "deploy_id long, repository_id long, environment string, status string, created_at timestamp_ntz")
    found = D.derive_recovery_time(staged).collect()
    assert sorted((r.deploy_id, r.restored_at, r.recovery_time_minutes) for r in found if r.restored_at) == [
        (1, late, 719), (4, at(2025, 9, 1), 263_520), (4, at(2025, 9, 1), 263_520)]
    assert sorted(r.deploy_id for r in found if r.is_failure_event) == [1, 4, 4, 7, 8, 10, 12] and len(found) == len(rows)


def test_recovery_time_carries_only_its_columns(spark, odd):
    plan = elt.derive_recovery_time(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "repository_id#" in plan and not any(f"{c}#" in plan for c in ("pr_id", "creator_id", "trigger"))


def test_latest_row_ordered_by_names(spark):
    rows = [(1, 5, None, "a"), (1, 5, None, "b"), (1, None, 9, "c"), (None, 1, 2, "d"), (None, 1, 3, "e"), (2, None, None, None)]
    df = spark.createDataFrame(rows, "k long, at long, id long, text string")
    want = [(1, 5, None, "b"), (None, 1, 3, "e"), (2, None, None, None)]
    for order in (["at", "id"], [F.col("at"), F.col("id")]):
        assert {tuple(r) for r in latest_per_key(df, ["k"], order).collect()} == set(want)


def test_current_pulls(spark, odd):
    pulls = pdf(spark, odd, "pulls")
    pulls["_m"] = pulls.merged_at.notna()
    pulls["_c"] = pulls.closed_at.notna()
    want = pulls.sort_values(["pr_id", "_ingested_at", "_m", "_c"]).groupby("pr_id").tail(1).set_index("pr_id")
    got = S.current_pulls(read_table(spark, odd, "pulls")).toPandas().set_index("pr_id")
    assert sorted(got.index) == sorted(want.index)
    assert (got.loc[want.index, "_ingested_at"] == want["_ingested_at"]).all()
    assert (got.loc[want.index, "merged_at"].isna() == want["merged_at"].isna()).all()


def test_lead_time_and_change_volume(spark, odd):
    raw = pdf(spark, odd, "commits")
    commits = raw.sort_values("_ingested_at").groupby("sha").tail(1)
    first = commits.dropna(subset=["pr_id"]).groupby("pr_id").committed_at.min()
    vol = commits.dropna(subset=["pr_id"]).groupby("pr_id").agg(n=("sha", "count"), added=("lines_added", "sum"))
    vol.index = vol.index.astype("int64")
    got = D.derive_change_volume(read_table(spark, odd, "commits")).toPandas().set_index("pr_id")
    assert sorted(got.index) == sorted(vol.index)
    assert (got.loc[vol.index, "n_commits"].to_numpy() == vol.n.to_numpy()).all()
    assert (got.loc[vol.index, "lines_added"].fillna(0).to_numpy() == vol.added.to_numpy()).all()
    st = S.staged_deploys(read_table(spark, odd, "deploy_feed"))
    lt = D.derive_lead_time(st, read_table(spark, odd, "commits")).toPandas()
    for r in lt.itertuples():
        if pd.isna(r.pr_id) or float(r.pr_id) not in first.index:
            assert pd.isna(r.first_commit_at)
        else:
            assert r.first_commit_at == first[r.pr_id]


def test_ai_share(spark, odd):
    commits = pdf(spark, odd, "commits").sort_values("_ingested_at").groupby("sha").tail(1).copy()
    usage = pdf(spark, odd, "assistant_usage").sort_values("_ingested_at")
    usage = usage.groupby(["engineer_id", "usage_date", "tool"]).tail(1)
    accepted = usage.groupby(["engineer_id", "usage_date"]).lines_accepted.apply(lambda s: s.fillna(0).sum())
    commits["d"] = commits.committed_at.dt.date
    commits["added"] = commits.lines_added.fillna(0)
    day_added = commits.dropna(subset=["author_id"]).groupby(["author_id", "d"]).added.sum()

    def share(author, day):
        if pd.isna(author):
            return 0.0
        a = day_added.get((author, day), 0)
        if not a:
            return 0.0
        return min(1.0, accepted.get((author, day), 0) / a)

    want = {}
    for pr, g in commits.dropna(subset=["pr_id"]).groupby("pr_id"):
        total = g.added.sum()
        ai = sum(r.added * share(r.author_id, r.d) for r in g.itertuples())
        want[pr] = None if total == 0 else ai / total
    got = D.derive_ai_share(read_table(spark, odd, "commits"), read_table(spark, odd, "assistant_usage")).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[r.pr_id]
        assert (w is None and pd.isna(r.ai_generated_pct)) or math.isclose(w, r.ai_generated_pct, abs_tol=1e-9)


def test_review_metrics(spark, odd):
    reviews = pdf(spark, odd, "reviews").sort_values("_ingested_at").groupby("review_id").tail(1).copy()
    reviews["state"] = reviews.state.str.strip().str.upper()
    got = D.derive_review_metrics(S.current_pulls(read_table(spark, odd, "pulls")), read_table(spark, odd, "reviews")).toPandas()
    got = got.set_index("pr_id")
    for pr, g in reviews.groupby("pr_id"):
        if pr not in got.index:
            continue
        assert got.loc[pr, "num_approvals"] == (g.state == "APPROVED").sum()
        assert got.loc[pr, "num_changes_requested"] == (g.state == "CHANGES_REQUESTED").sum()
        assert got.loc[pr, "num_comments"] == g.comment_count.fillna(0).sum()


def test_link_pulls_to_issues(spark, odd):
    got = D.link_pulls_to_issues(
        S.current_pulls(read_table(spark, odd, "pulls")), S.current_issues(read_table(spark, odd, "issues"))
    ).toPandas().set_index("pr_id")
    pulls = S.current_pulls(read_table(spark, odd, "pulls")).toPandas()
    keys = set(pdf(spark, odd, "issues").issue_key)
    for r in pulls.itertuples():
        m = re.search(r"[A-Z][A-Z0-9]+-[0-9]+", r.branch or "")
        key = m.group(0) if m else None
        assert got.loc[r.pr_id, "branch_key"] == key or (key is None and got.loc[r.pr_id, "branch_key"] is None)
        assert bool(got.loc[r.pr_id, "issue_found"]) == (key in keys)


def test_assign_sprints(spark, odd):
    sprints = pdf(spark, odd, "sprints")
    got = cal.assign_sprints(read_table(spark, odd, "sprints")).toPandas()
    assert len(got) == sprints.board.nunique() * 731
    sample = got.iloc[:: max(1, len(got) // 400)]
    for r in sample.itertuples():
        cover = sprints[(sprints.board == r.board) & (sprints.start_date <= r.date_full) & (sprints.end_date >= r.date_full)]
        if cover.empty:
            assert pd.isna(r.sprint_id)
        else:
            best = cover.sort_values(["start_date", "sprint_id"]).iloc[-1]
            assert r.sprint_id == best.sprint_id


def test_business_days_closed_form(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 60, 3)]
    pairs = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in days for b in days)]
    df = spark.createDataFrame(pairs, "sprint_id long, start_date date, end_date date")
    got = {r.sprint_id: r.business_days for r in cal.sprint_business_days(df).collect()}
    for i, a, b in pairs:
        n = sum(1 for k in range((b - a).days + 1) if (a + dt.timedelta(days=k)).weekday() < 5)
        assert got[i] == max(1, n)


def test_handles_and_roles(spark):
    # Made-up names with accents, double blanks and a long surname.
    people = spark.createDataFrame(
        [(1, "Ana  Lúcia Souza", "L5", True, None, None), (2, " Zé Ninguém ", "L9", False, "tool_a", dt.date(2025, 1, 1)),
         (3, "Bo Averyveryverylongsurnamehere", None, True, "tool_b", None)],
        "engineer_id long, full_name string, seniority_level string, uses_ai_tools boolean, ai_tool_name string, "
        "ai_adoption_date date",
    ).selectExpr("*", "'x' as github_username", "'s' as squad", "1 as experience_years",
                 "cast(null as date) as hire_date", "true as is_reviewer")
    got = {r.engineer_id: r for r in dims.engineer_dimension(people).collect()}
    assert got[1].handle == "asouza" and got[1].role == "Tech Lead" and got[1].ai_adoption_date == dt.date(2025, 3, 1)
    assert got[2].handle == "zninguém" and got[2].role is None and got[2].ai_tool_name == "none"
    assert got[2].ai_adoption_date is None
    assert got[3].handle == "baveryveryverylongsu" and len(got[3].handle) == 20


def test_reject_reasons(spark):
    # Made-up deployment documents, one per kind of defect.
    docs = [
        (1, '{"deploy_id": 1, "environment": " Production ", "status": "SUCCESS", "created_at": "2025-01-01T10:00:00Z"}'),
        (2, '{"deploy_id": 2, "environment": "prod", "status": "done", "created_at": "01/02/2025 10:00"}'),
        (3, '{"deploy_id": 3, "environment": "staging", "status": "fail'),
        (4, '{"environment": "canary", "status": "partial", "created_at": "2025-01-01T10:00:00+00:00"}'),
        (5, '[1, 2]'),
    ]
    feed = spark.createDataFrame([(i, dt.datetime(2025, 1, 2), p) for i, p in docs], "event_id long, _ingested_at timestamp_ntz, payload string")
    got = {r.event_id: list(r.reasons) for r in S.reject_reasons(S.parse_deploy_feed(feed)).collect()}
    assert got == {
        1: [], 2: ["bad_created_at", "unknown_environment", "unknown_status"], 3: ["unparseable_json"],
        4: ["missing_deploy_id"], 5: ["unparseable_json"],
    }


def test_top_k_is_exact_under_a_hot_group(spark):
    rows = [("hot", i, i % 7) for i in range(3000)] + [("cold", i, i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, id long, ts long")
    from pyspark.sql import functions as F

    got = top_k_per_group(df, ["g"], [F.col("ts").desc(), F.col("id").asc()], 100, F.xxhash64("id"), buckets=16).toPandas()
    want = pd.DataFrame(rows, columns=["g", "id", "ts"]).sort_values(["g", "ts", "id"], ascending=[True, False, True])
    want = want.groupby("g").head(100)
    assert sorted(zip(got.g, got.id)) == sorted(zip(want.g, want.id))
    assert sorted(got[got.g == "hot"]["rank"]) == list(range(1, 101))


def test_calendar_spans_the_deploys(spark, odd):
    from deployscope.plans import elt

    facts = pdf(spark, odd, "deploy_facts")
    days = pd.to_datetime(facts.timestamp_deploy.dropna()).dt.date
    got = elt.calendar_dimension(spark, odd).toPandas().set_index("date_full")
    want = pd.date_range(days.min(), days.max(), freq="D").date
    assert list(got.index) == list(want)
    for d in want:
        row = got.loc[d]
        iso = d.isocalendar()
        assert row.time_id == d.year * 10_000 + d.month * 100 + d.day
        assert (row.day_of_week, row.week_number, row.year) == (iso.weekday, iso.week, d.year)
        assert row.is_business_day == (iso.weekday <= 5)
        assert row.sprint_number == (d.timetuple().tm_yday - 1) // 14 + 1


def test_sql_over_registered_views(spark, odd):
    from deployscope.plans import metrics
    from deployscope.sources.tables import register_views

    register_views(spark, odd, ("deploy_facts", "repositories"))
    sql = spark.sql(
        "SELECT scenario, count(DISTINCT deploy_id) AS n FROM deploy_facts "
        "WHERE environment = 'production' GROUP BY scenario"
    )
    got = {r.scenario: r.n for r in sql.collect()}
    want = {}
    for r in metrics.lead_time(spark, odd).collect():
        want[r.scenario] = want.get(r.scenario, 0) + r.n_deploys
    assert got == want


def test_deploy_fact_has_one_row_per_staged_deploy(spark, odd):

    feed, commits = read_table(spark, odd, "deploy_feed"), read_table(spark, odd, "commits")
    staged = S.staged_deploys(feed)
    fact = pipeline.build_deploy_fact(spark, odd).toPandas().set_index("deploy_id")
    assert fact.index.is_unique
    st = staged.toPandas().set_index("deploy_id")
    assert sorted(fact.index) == sorted(st.index)
    # Deploys without a pull request take the null-key path around the pr_id joins.
    assert st.pr_id.isna().any() and st.pr_id.notna().any()

    def same(a, b) -> bool:
        return (pd.isna(a) and pd.isna(b)) or a == b

    lead = D.derive_lead_time(staged, commits).toPandas().set_index("deploy_id")
    rec = D.derive_recovery_time(staged).toPandas().set_index("deploy_id")
    vol = D.derive_change_volume(commits).toPandas().set_index("pr_id")
    for d, row in fact.iterrows():
        assert same(row.lead_time_minutes, lead.loc[d, "lead_time_minutes"]), d
        assert same(row.recovery_time_minutes, rec.loc[d, "recovery_time_minutes"]), d
        pr = st.loc[d, "pr_id"]
        want_added = vol.loc[pr, "lines_added"] if not pd.isna(pr) and pr in vol.index else None
        assert same(row.lines_added, want_added), d
        assert row.deploy_status == st.loc[d, "status"] and row.is_rollback == (st.loc[d, "status"] == "rolled_back")


def test_daily_run_audit_counts(spark, odd):

    feed = read_table(spark, odd, "deploy_feed")
    audit = {(r.layer, r.table_name): r.n_rows for r in pipeline.daily_elt_run(spark, odd).collect()}
    checked = S.reject_reasons(S.parse_deploy_feed(feed))
    assert audit[("star", "fact_deploys")] == S.staged_deploys(feed).count()
    assert audit[("quarantine", "deploys")] == checked.filter(~F.col("is_valid")).count()
    assert audit[("staging", "pulls")] == read_table(spark, odd, "pulls").select("pr_id").distinct().count()
    sprints = read_table(spark, odd, "sprints").toPandas()
    assert audit[("star", "dim_time")] == (max(sprints.end_date.max(), C.DATA_END) - C.DATA_START).days + 1


def test_daily_run_can_follow_another_on_the_same_store(spark, sf_small, scratch_dir):

    first = sorted(pipeline.daily_elt(spark, sf_small, scratch_dir).collect())
    assert sorted(pipeline.daily_elt(spark, sf_small, scratch_dir).collect()) == first


def test_calendar_reaches_a_deploy_after_the_usual_span(spark):

    deploys = spark.sql("SELECT TIMESTAMP_NTZ '2026-02-03 10:00:00' AS created_at")
    sprints = spark.sql("SELECT DATE '2025-12-29' AS start_date, DATE '2026-01-11' AS end_date")
    days = cal.calendar_spanning(pipeline.calendar_dates(deploys, sprints), "day")
    assert days.agg(F.min("date_full"), F.max("date_full")).first() == (C.DATA_START, dt.date(2026, 2, 3))


def test_pull_request_joins_of_the_fact_need_no_shuffle(spark, sf_small, scratch_dir):
    st = pipeline.stage_by_pull(spark, sf_small, scratch_dir, "staging_test")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = pipeline.assemble_deploy_fact(st["deploys"], st["pulls"], st["commits"], st["reviews"], read_table(spark, sf_small, "assistant_usage"))
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(pr_id" in line]
    assert len(moved) == 1, moved  # the AI share, which is counted by author and day first
