"""Sketched period figures, shift dates, reviewer ranks, changing fields and streamed outage alerts against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deployscope.operators import staging as S
from deployscope.plans import periods, reviews, search, shifts
from deployscope.plans.star import production_deploys
from deployscope.sources.tables import read_table, read_tables
from deployscope.streaming import outages
from deployscope.streaming.jobs import run_until_caught_up, table_stream
from tests.conftest import data_root

# --- any period -------------------------------------------------------------------------------


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_period_figures_stay_within_their_bounds(spark, name):
    base = os.path.join(data_root(), name)
    facts, repos = read_tables(spark, base, "deploy_facts", "repositories")
    days = defaultdict(list)
    for r in production_deploys(facts).join(repos, "repository_id").select(
            "scenario", "squad", "time_id", "engineer_id", "lead_time_minutes", "is_rollback", "deploy_status").collect():
        days[r.scenario, r.squad].append((dt.datetime.strptime(str(r.time_id), "%Y%m%d").date(), r))
    want = {}
    for (scenario, squad), rows in days.items():
        for end, n in periods.month_end_periods():
            inside = [r for day, r in rows if end - dt.timedelta(days=n) < day <= end]
            if inside:
                want[scenario, squad, end, n] = inside
    got = {(r.scenario, r.squad, r.end_date, r.days): r for r in periods.any_period_figures(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        r, people = got[key], len({x.engineer_id for x in rows})
        assert (r.n_deploys, r.n_failures) == (len(rows), sum(bool(x.is_rollback) or x.deploy_status == "failure" for x in rows))
        assert r.approx_engineers == people if people < 100 else abs(r.approx_engineers / people - 1) <= 0.05
        times = np.array([x.lead_time_minutes for x in rows if x.lead_time_minutes is not None])
        for q, v in ((0.5, r.approx_median_min), (0.95, r.approx_p95_min)):
            assert v is None if not len(times) else (times < v).mean() <= q + 0.02 and (times <= v).mean() >= q - 0.02


# --- shifts -----------------------------------------------------------------------------------


def cheapest(values: list[float]) -> tuple[float, int]:
    """Least cost of all divisions into stretches of four and more, tried one by one, and its number of cuts."""
    n = len(values)
    fee = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    costs = []
    for k in range(n // 4):
        for begins in combinations(range(4, n - 3), k):
            parts = np.split(np.array(values), begins)
            if all(len(p) >= 4 for p in parts):
                costs.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + k * fee, 9), k))
    return min(costs)


def test_cuts_equal_the_best_of_all_divisions():
    rng = random.Random(11)
    for _ in range(40):
        level, values = 5.0, []
        for _ in range(rng.randint(8, 19)):
            level = rng.choice([level] * 5 + [level + 9])
            values.append(level + rng.gauss(0, 1))
        begins = shifts.cuts(np.array(values))
        parts = np.split(np.array(values), begins)
        fee = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
        assert (round(sum(((p - p.mean()) ** 2).sum() for p in parts) + len(begins) * fee, 9), len(begins)) == cheapest(values)


def test_planted_shifts_are_found_and_flat_series_have_none(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(60)]
    rng = random.Random(12)
    rows = [("a", None, "lead_time_h", w, (10.0 if k < 25 else 4.0) + rng.gauss(0, 0.5)) for k, w in enumerate(weeks)]
    rows += [("a", "Data", "cfr_pct", w, 7.1) for w in weeks] + [("a", "Data", "lead_time_h", w, 1.0) for w in weeks[:3]]
    found = shifts.compute_shift_dates(spark.createDataFrame(rows, "scenario string, squad string, metric string, week date, value double")).collect()
    assert [(r.squad, r.shift_week) for r in found] == [(None, weeks[25])]
    assert abs(found[0].value_before - 10) < 0.5 and abs(found[0].value_after - 4) < 0.5


# --- reviewers --------------------------------------------------------------------------------


def test_dependence_solves_the_pagerank_equation(spark, sf_small, scratch_dir):
    pulls, seen = read_tables(spark, sf_small, "pulls", "reviews")
    # Someone whom others review but who reviews nobody, and one who is never reviewed, made up for the test.
    links = [(r.author, r.reviewer, r.n_pulls) for r in reviews.review_links(pulls, seen).collect()] + [(-1, 1, 3), (1, -2, 2), (-3, -2, 1)]
    people = sorted({p for a, b, _ in links for p in (a, b)})
    n, at = len(people), {p: i for i, p in enumerate(people)}
    flow = np.zeros((n, n))
    for author, reviewer, pulls_ in links:
        flow[at[reviewer], at[author]] += pulls_
    totals = flow.sum(axis=0)
    flow = np.where(totals > 0, flow / np.where(totals > 0, totals, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    shares = {a: sum(k for x, _, k in links if x == a) for a, _, _ in links}
    table = spark.createDataFrame([(a, b, k, k / shares[a]) for a, b, k in links], "author long, reviewer long, n_pulls long, share double")
    got = {r.engineer_id: r.dependence for r in reviews.dependence(table, f"{scratch_dir}/ranks").collect()}
    assert got.keys() == at.keys() and max(abs(got[p] - want[at[p]]) for p in people) < 1e-10


def test_reviews_counted_per_pull_and_author(spark, scratch_dir):
    at = dt.datetime(2025, 1, 1)
    pulls = spark.createDataFrame([(1, 10, None, None, at), (2, 10, None, None, at), (3, 11, None, None, at), (4, None, None, None, at), (1, 10, None, None, at)],
                                  "pr_id long, author_id long, merged_at timestamp_ntz, closed_at timestamp_ntz, _ingested_at timestamp_ntz")
    rows = [(1, 1, 11), (2, 1, 11), (3, 2, 11), (4, 3, 11), (5, 3, 12), (6, 4, 12), (7, 99, 12), (8, 1, None), (1, 1, 11)]
    seen = spark.createDataFrame([(i, p, who, "COMMENTED", at) for i, p, who in rows], "review_id long, pr_id long, reviewer_id long, state string, _ingested_at timestamp_ntz")
    got = reviews.compute_review_dependence(pulls, seen, scratch_dir).collect()
    assert {(r.engineer_id, r.n_pulls_reviewed, r.n_authors) for r in got} == {(10, 0, 0), (11, 2, 1), (12, 1, 1)}
    assert sum(r.dependence for r in got) == pytest.approx(1)


# --- fields -----------------------------------------------------------------------------------


# --- search -----------------------------------------------------------------------------------


def test_search_reads_only_the_postings_of_its_words(spark, sf_small, scratch_dir):
    search.write_index(read_table(spark, sf_small, "pulls"), scratch_dir)
    assert [r.pr_id for r in search.search(spark, scratch_dir, ["CHECKOUT"]).orderBy("position").collect()] == [
        r.pr_id for r in search.search(spark, scratch_dir, ["checkout"]).orderBy("position").collect()]
    plan = spark.read.parquet(f"{scratch_dir}/postings").where(F.col("word").isin("checkout"))._jdf.queryExecution().toString()
    assert "PushedFilters: [In(word" in plan or "EqualTo(word,checkout)" in plan
    assert search.search(spark, scratch_dir, ["nosuchword", "!!"]).count() == 0


# --- outage alerts ----------------------------------------------------------------------------


def test_alerts_survive_restarts_and_late_recoveries(spark, scratch_dir):
    """Deployment documents made up for the test, landing in four files."""

    def event(i: int, deploy: int, status: str, hour: float, repo: int = 1, landed: int = 0) -> tuple:
        at = dt.datetime(2025, 5, 1) + dt.timedelta(hours=hour)
        payload = {"deploy_id": deploy, "repository_id": repo, "environment": "Production ", "status": status, "created_at": at.isoformat() + "Z"}
        return i, dt.datetime(2025, 5, 2) + dt.timedelta(minutes=landed or i), json.dumps(payload)

    files = [
        [event(1, 1, "failure", 0), event(2, 2, "failure", 3, repo=2)],  # by the clock at 3:00, only deploy 1 has lasted two hours
        [event(3, 3, "success", 6, repo=3)],  # now deploy 2 has as well
        [event(4, 4, "success", 1), event(5, 5, "success", 9, repo=2)],  # a late recovery disproves the first alert
        [event(6, 2, "failure", 3, repo=2), event(7, 6, "failure", 9.5, repo=3), event(8, 7, "canceled", 12, repo=9)],
    ]
    want = [{1: None}, {1: None, 2: None}, {2: 9}, {2: 9, 6: None}]
    os.makedirs(f"{scratch_dir}/feed")
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, "event_id long, _ingested_at timestamp_ntz, payload string").coalesce(1).write.parquet(f"{scratch_dir}/part{k}")
        part = next(f for f in os.listdir(f"{scratch_dir}/part{k}") if f.endswith(".parquet"))
        os.rename(f"{scratch_dir}/part{k}/{part}", f"{scratch_dir}/feed/deploy_feed-{k}.parquet")
        run_until_caught_up(outages.start_outage_alerts(table_stream(spark, f"{scratch_dir}/feed", "deploy_feed"), f"{scratch_dir}/alerts"))
        got = {r.deploy_id: r.restored_at and r.restored_at.hour for r in outages.read_alerts(spark, f"{scratch_dir}/alerts").collect()}
        assert got == want[k]
    # A batch that is replayed after a stop tells nothing twice.
    last = spark.read.parquet(f"{scratch_dir}/feed/deploy_feed-3.parquet")
    outages.alert_handler(f"{scratch_dir}/alerts")(last, 3)
    assert {r.deploy_id for r in outages.read_alerts(spark, f"{scratch_dir}/alerts").collect()} == {2, 6}
    assert S.staged_deploys(last).count() == 3
