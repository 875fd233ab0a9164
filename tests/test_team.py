"""Team-level analyses: a hand-made sprint case and pandas versions over the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pytest

from deployscope.operators import calendar as cal
from deployscope.plans import team
from deployscope.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def pdf(spark, base, name) -> pd.DataFrame:
    return read_table(spark, base, name).toPandas()


def latest(df: pd.DataFrame, key, order: list[str]) -> pd.DataFrame:
    """Latest row per key; rows tying on ``order`` are broken by the other columns, nulls lowest."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and not c.startswith("_") or c == "_ingested_at"]
    return df.sort_values(order + rest, na_position="first", kind="stable").groupby(keys).tail(1)


def floor_minutes(start: pd.Series, end: pd.Series) -> pd.Series:
    us = (end - start) // pd.Timedelta(microseconds=1)
    return np.floor(us / 60_000_000)


def month(s: pd.Series) -> pd.Series:
    return pd.to_datetime(s).dt.to_period("M").dt.start_time.dt.date


def current_pulls(pulls: pd.DataFrame) -> pd.DataFrame:
    p = pulls.assign(_m=pulls.merged_at.notna(), _c=pulls.closed_at.notna())
    return latest(p, "pr_id", ["_ingested_at", "_m", "_c"])


def close(a, b) -> bool:
    if a is None or b is None or (isinstance(a, float) and np.isnan(a)) or (isinstance(b, float) and np.isnan(b)):
        return (a is None or np.isnan(a)) and (b is None or np.isnan(b))
    return abs(a - b) <= 0.0051


def test_board_sprint_delivery_by_hand(spark):
    # Made-up board sprints: sprint 2 overlaps the end of sprint 1 and wins those days;
    # a gap follows sprint 2, and deploys there belong to no sprint.
    sprints = spark.createDataFrame(
        [(1, "Core", 1, "Core 1", dt.date(2024, 1, 1), dt.date(2024, 1, 14), "closed"),
         (2, "Core", 2, "Core 2", dt.date(2024, 1, 12), dt.date(2024, 1, 25), "closed")],
        "sprint_id long, board string, sprint_number int, sprint_name string, start_date date, end_date date, state string",
    )
    rows = [
        ("s", "Core", dt.date(2024, 1, 3), "success", False, 60, None),
        ("s", "Core", dt.date(2024, 1, 10), "failure", True, 120, 30),
        ("s", "Core", dt.date(2024, 1, 13), "success", False, 180, None),
        ("s", "Core", dt.date(2024, 1, 28), "success", False, 10, None),
        ("s", "Other", dt.date(2024, 1, 3), "success", False, 10, None),
    ]
    wide = spark.createDataFrame(
        rows, "scenario string, squad string, date_full date, deploy_status string, is_failure boolean, "
              "lead_time_minutes int, recovery_time_minutes int",
    )
    got = {r.sprint_id: r for r in team.compute_board_sprint_delivery(wide, sprints).collect()}
    assert set(got) == {1, 2}
    s1, s2 = got[1], got[2]
    assert (s1.first_date, s1.last_date, s1.business_days) == (dt.date(2024, 1, 1), dt.date(2024, 1, 11), 9)
    assert (s2.first_date, s2.last_date, s2.business_days) == (dt.date(2024, 1, 12), dt.date(2024, 1, 25), 10)
    assert (s1.n_deploys, s1.n_success, s1.n_failures, s1.cfr_pct) == (2, 1, 1, 50.0)
    assert s1.deploys_per_business_day == round(1 / 9, 3)
    assert (s1.avg_lead_time_h, s1.avg_recovery_h) == (1.5, 0.5)
    assert (s2.n_deploys, s2.n_success, s2.avg_lead_time_h, s2.avg_recovery_h) == (1, 1, 3.0, None)


def test_review_load_per_reviewer(spark, odd):
    reviews = latest(pdf(spark, odd, "reviews"), "review_id", ["_ingested_at"])
    reviews = reviews.assign(state=reviews.state.str.strip().str.upper())
    reviews = reviews[reviews.reviewer_id.notna() & reviews.submitted_at.notna()]
    authors = current_pulls(pdf(spark, odd, "pulls"))[["pr_id", "author_id"]]
    engs = pdf(spark, odd, "engineers")
    r = reviews.merge(authors, on="pr_id", how="left").merge(
        engs[["engineer_id", "uses_ai_tools"]].rename(columns={"engineer_id": "author_id"}), on="author_id", how="left"
    )
    r["month"] = month(r.submitted_at)
    want = {}
    for (rev, m), g in r.groupby(["reviewer_id", "month"]):
        want[(int(rev), m)] = (
            len(g), g.pr_id.nunique(), int(g.comment_count.fillna(0).sum()), int((g.state == "APPROVED").sum()),
            int((g.state == "CHANGES_REQUESTED").sum()), int(g.uses_ai_tools.eq(True).sum()),
        )
    got_df = team.review_load_per_reviewer(spark, odd).toPandas()
    got = {
        (int(x.reviewer_id), x.month): (x.reviews, x.prs_reviewed, x.comments, x.approvals, x.changes_requested, x.ai_author_reviews)
        for x in got_df.itertuples()
    }
    assert got == want
    shares = got_df.groupby(["squad", "month"], dropna=False).share_of_squad_pct.sum()
    assert np.allclose(shares, 100.0, atol=0.05 * got_df.groupby(["squad", "month"], dropna=False).size().max())


def test_issue_cycle_time(spark, odd):
    issues = pdf(spark, odd, "issues")
    cur = latest(issues.assign(_r=issues.resolved_at.notna()), "issue_key", ["_ingested_at", "_r"])
    boards = pdf(spark, odd, "sprints")[["sprint_id", "board"]]
    cur = cur.merge(boards, on="sprint_id", how="left")
    pulls = current_pulls(pdf(spark, odd, "pulls"))
    key_re = re.compile(r"[A-Z][A-Z0-9]+-[0-9]+")
    named = {m.group(0) for b in pulls.branch.dropna() if (m := key_re.search(b))}
    cur["_has_pr"] = cur.issue_key.isin(named)
    minutes = floor_minutes(cur.created_at, cur.resolved_at)
    cur["cycle_h"] = np.where(minutes >= 0, minutes / 60.0, np.nan)
    got = team.issue_cycle_time(spark, odd).toPandas()
    keys = ["issue_type", "priority", "board"]
    assert len(got) == cur.groupby(keys, dropna=False).ngroups
    got = got.set_index(keys)
    for k, g in cur.groupby(keys, dropna=False):
        k = tuple(None if isinstance(v, float) and np.isnan(v) else v for v in k)
        row = got.loc[[k]].iloc[0]
        assert (row.n_issues, row.n_resolved, row.n_with_pull_request) == (len(g), g.resolved_at.notna().sum(), g._has_pr.sum())
        h = g.cycle_h.dropna()
        if len(h):
            assert close(row.avg_cycle_h, h.mean())
            assert close(row.median_cycle_h, float(np.quantile(h, 0.5)))
            assert close(row.p90_cycle_h, float(np.quantile(h, 0.9)))
        else:
            assert pd.isna(row.avg_cycle_h) and pd.isna(row.median_cycle_h)


def test_engineer_ai_usage_vs_speed(spark, odd):
    usage = latest(pdf(spark, odd, "assistant_usage"), ["engineer_id", "usage_date", "tool"], ["_ingested_at"])
    usage["month"] = month(usage.usage_date)
    u = usage.groupby(["engineer_id", "month"]).agg(
        shown=("suggestions_shown", lambda s: s.sum(min_count=1)),
        accepted=("suggestions_accepted", lambda s: s.sum(min_count=1)),
    )
    pulls = current_pulls(pdf(spark, odd, "pulls"))
    merged = pulls[pulls.merged_at.notna() & pulls.author_id.notna()]
    commits = latest(pdf(spark, odd, "commits"), "sha", ["_ingested_at"])
    first = commits.dropna(subset=["pr_id"]).groupby("pr_id").committed_at.min().rename("first_commit_at")
    reviews = latest(pdf(spark, odd, "reviews"), "review_id", ["_ingested_at"])
    approved = reviews[reviews.state.str.strip().str.upper() == "APPROVED"].groupby("pr_id").submitted_at.max().rename("final")
    m = merged.merge(first, left_on="pr_id", right_index=True, how="left").merge(approved, left_on="pr_id", right_index=True, how="left")
    m["to_merge"] = floor_minutes(m.first_commit_at, m.merged_at)
    m.loc[m.to_merge < 0, "to_merge"] = np.nan
    m["review"] = floor_minutes(m.opened_at, m.final)
    m["month"] = month(m.merged_at)
    p = m.groupby(["author_id", "month"]).agg(n=("pr_id", "count"), merge=("to_merge", "mean"), review=("review", "mean"))
    p.index = p.index.set_names(["engineer_id", "month"])
    want = u.join(p, how="outer")

    got = team.engineer_ai_usage_vs_speed(spark, odd).toPandas().set_index(["engineer_id", "month"])
    assert sorted(got.index) == sorted((int(a), b) for a, b in want.index)
    for (e, mo), w in want.iterrows():
        g = got.loc[(int(e), mo)]
        assert close(g.suggestions_shown, w.shown) and close(g.suggestions_accepted, w.accepted)
        assert g.merged_prs == (0 if pd.isna(w.n) else w.n)
        assert close(g.avg_commit_to_merge_h, w["merge"] / 60.0)
        assert close(g.avg_review_time_h, w.review / 60.0)


def test_sprint_carryover(spark, odd):
    issues = pdf(spark, odd, "issues")
    cur = latest(issues.assign(_r=issues.resolved_at.notna()), "issue_key", ["_ingested_at", "_r"])
    sprints = pdf(spark, odd, "sprints")
    j = cur.merge(sprints, on="sprint_id")
    j["done"] = j.resolved_at.notna() & (j.resolved_at.dt.date <= j.end_date)
    got = team.sprint_carryover(spark, odd).toPandas().set_index("sprint_id")
    assert sorted(got.index) == sorted(j.sprint_id.unique())
    for sid, g in j.groupby("sprint_id"):
        row = got.loc[sid]
        assert (row.n_issues, row.n_done_in_sprint, row.n_carried_over) == (len(g), g.done.sum(), len(g) - g.done.sum())
        assert row.n_bugs == (g.issue_type == "Bug").sum()
        assert row.period == ("pre" if g.start_date.iloc[0] < dt.date(2025, 3, 1) else "post")
        assert close(row.completion_pct, 100.0 * g.done.sum() / len(g))


def test_reviewer_turnaround(spark, odd):
    reviews = latest(pdf(spark, odd, "reviews"), "review_id", ["_ingested_at"])
    reviews = reviews[reviews.reviewer_id.notna() & reviews.submitted_at.notna()]
    first = reviews.groupby(["pr_id", "reviewer_id"]).submitted_at.min().rename("first").reset_index()
    opened = current_pulls(pdf(spark, odd, "pulls"))[["pr_id", "opened_at"]]
    m = first.merge(opened, on="pr_id", how="left")
    minutes = floor_minutes(m.opened_at, m["first"])
    m["wait_h"] = np.where(minutes >= 0, minutes / 60.0, np.nan)
    m["month"] = month(m["first"])
    got = team.reviewer_turnaround(spark, odd).toPandas().set_index(["reviewer_id", "month"])
    want = m.groupby(["reviewer_id", "month"])
    assert len(got) == want.ngroups
    for (rev, mo), g in want:
        row = got.loc[(int(rev), mo)]
        assert row.n_prs == len(g)
        h = g.wait_h.dropna()
        if len(h):
            assert close(row.avg_wait_h, h.mean())
            assert close(row.median_wait_h, float(np.quantile(h, 0.5)))
            assert close(row.p90_wait_h, float(np.quantile(h, 0.9)))
        else:
            assert pd.isna(row.median_wait_h)


def test_review_wait_after_push(spark, odd):
    reviews = latest(pdf(spark, odd, "reviews"), "review_id", ["_ingested_at"])
    reviews = reviews[reviews.pr_id.notna() & reviews.submitted_at.notna()]
    commits = latest(pdf(spark, odd, "commits"), "sha", ["_ingested_at"])
    commits = commits[commits.pr_id.notna() & commits.committed_at.notna()]
    by_pr = {pr: sorted(g.committed_at) for pr, g in commits.groupby("pr_id")}
    last = []
    for r in reviews.itertuples():
        earlier = [t for t in by_pr.get(r.pr_id, []) if t <= r.submitted_at]
        last.append(max(earlier) if earlier else pd.NaT)
    reviews = reviews.assign(last=last)
    got_pairs = {r.review_id: r.last_commit_at for r in team.last_commit_before_review(
        read_table(spark, odd, "reviews"), read_table(spark, odd, "commits")).collect()}
    for r in reviews.itertuples():
        want = None if pd.isna(r.last) else r.last.to_pydatetime()
        assert got_pairs[r.review_id] == want, r.review_id

    rows = reviews[reviews.reviewer_id.notna()].copy()
    rows["wait"] = floor_minutes(rows["last"], rows.submitted_at)
    rows["month"] = month(rows.submitted_at)
    got = team.review_wait_after_push(spark, odd).toPandas().set_index(["reviewer_id", "month"])
    want = rows.groupby(["reviewer_id", "month"])
    assert len(got) == want.ngroups
    for (rev, mo), g in want:
        row = got.loc[(int(rev), mo)]
        assert (row.n_reviews, row.n_after_commit) == (len(g), g.wait.notna().sum())
        w = g.wait.dropna()
        if len(w):
            assert close(row.avg_wait_h, w.mean() / 60.0)
            assert close(row.median_wait_h, float(np.quantile(w, 0.5)) / 60.0)
            assert close(row.p90_wait_h, float(np.quantile(w, 0.9)) / 60.0)


def test_sprint_days_keep_sprints_that_end_after_the_data(spark):
    rows = [("Growth", 1, 1, "s", dt.date(2025, 12, 29), dt.date(2026, 1, 11))]
    sprints = spark.createDataFrame(rows, "board string, sprint_id long, sprint_number int, sprint_name string, start_date date, end_date date")
    assert cal.sprint_days(sprints).count() == 14
