"""Derivation of per-deploy and per-pull-request measures from staged feeds.

Commits and reviews are both many per pull request, so each is aggregated to
one row per ``pr_id`` before it meets the deploys; no join here fans out.
Commit messages and review texts are left out first, so they are never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deployscope.functions import expressions as X
from deployscope.operators.joins import left_join_skip_nulls
from deployscope.operators.staging import distinct_commits, distinct_reviews, latest_usage


def _commits(commits: DataFrame, staged: bool) -> DataFrame:
    """Each commit once; ``staged`` commits are so already."""
    return commits if staged else distinct_commits(commits.drop("message"))


def branch_issue_key(branch) -> F.Column:
    """The first upper-case tracker key (``ABC-123``) in a branch name, else null."""
    return F.nullif(F.regexp_extract(branch, r"[A-Z][A-Z0-9]+-[0-9]+", 0), F.lit(""))


def link_pulls_to_issues(pulls_now: DataFrame, issues_now: DataFrame) -> DataFrame:
    """Each current pull request with the tracker issue its branch names, if any."""
    p = pulls_now.select("pr_id", branch_issue_key(F.col("branch")).alias("branch_key"))
    i = issues_now.select(
        F.col("issue_key").alias("branch_key"), "issue_type",
        F.col("status").alias("issue_status"), F.col("priority").alias("issue_priority"),
        F.lit(True).alias("_found"),
    )
    j = left_join_skip_nulls(p, i, "branch_key")
    return j.select(
        "pr_id", "branch_key", F.coalesce("_found", F.lit(False)).alias("issue_found"),
        "issue_type", "issue_status", "issue_priority",
    )


def first_commit_per_pr(commits: DataFrame, staged: bool = False) -> DataFrame:
    """Earliest commit time per pull request, each sha counted once (its latest delivery)."""
    c = _commits(commits, staged).filter(F.col("pr_id").isNotNull())
    return c.groupBy("pr_id").agg(F.min("committed_at").alias("first_commit_at"))


def derive_lead_time(staged: DataFrame, commits: DataFrame) -> DataFrame:
    """Minutes from the first commit of a deploy's pull request to the deploy."""
    j = left_join_skip_nulls(staged.select("deploy_id", "pr_id", "created_at"), first_commit_per_pr(commits), "pr_id")
    return j.select(
        "deploy_id", "pr_id", "first_commit_at",
        X.floor_minutes_between("first_commit_at", "created_at").alias("lead_time_minutes"),
    )


def review_summary(reviews: DataFrame, staged: bool = False) -> DataFrame:
    """Per pull request: final approval time, comments, approvals and change requests; ``staged`` reviews are distinct already."""
    r = reviews if staged else distinct_reviews(reviews.drop("body"))
    approved = F.col("state") == "APPROVED"
    return r.groupBy("pr_id").agg(
        F.max(F.when(approved, F.col("submitted_at"))).alias("final_approval_at"),
        F.sum(F.coalesce(F.col("comment_count"), F.lit(0))).cast("bigint").alias("num_comments"),
        F.count_if(approved).alias("num_approvals"),
        F.count_if(F.col("state") == "CHANGES_REQUESTED").alias("num_changes_requested"),
        F.min("submitted_at").alias("first_review_at"),
    )


def derive_review_metrics(pulls_now: DataFrame, reviews: DataFrame, staged: bool = False) -> DataFrame:
    """Review measures for every current pull request; pulls without reviews get zeros."""
    j = pulls_now.select("pr_id", "opened_at").join(review_summary(reviews, staged), "pr_id", "left")
    return j.select(
        "pr_id", "final_approval_at",
        X.floor_minutes_between("opened_at", "final_approval_at").alias("review_time_minutes"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("num_comments", "num_approvals", "num_changes_requested")],
    )


def derive_change_volume(commits: DataFrame, staged: bool = False) -> DataFrame:
    """Per pull request: distinct commits and total lines added and removed."""
    c = _commits(commits, staged).filter(F.col("pr_id").isNotNull())
    return c.groupBy("pr_id").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.sum("lines_added").cast("bigint").alias("lines_added"),
        F.sum("lines_removed").cast("bigint").alias("lines_removed"),
    )


def derive_ai_share(commits: DataFrame, usage: DataFrame, staged: bool = False) -> DataFrame:
    """Line-weighted AI share per pull request from assistant usage per author-day.

    ``day_share = least(1, accepted / added)`` for an author and date (0 when
    nothing was added); a pull request's share is its commits' lines weighted
    by their author-day share. Both sides are aggregated to one row per
    engineer-day before they are joined.
    """
    c = _commits(commits, staged).select(
        "pr_id", "author_id", F.to_date("committed_at").alias("d"),
        F.coalesce(F.col("lines_added"), F.lit(0)).cast("bigint").alias("added"),
    )
    accepted = latest_usage(usage).groupBy(F.col("engineer_id").alias("author_id"), F.col("usage_date").alias("d")).agg(
        F.sum(F.coalesce(F.col("lines_accepted"), F.lit(0))).cast("bigint").alias("accepted")
    )
    added = c.filter(F.col("author_id").isNotNull()).groupBy("author_id", "d").agg(F.sum("added").alias("day_added"))
    share = added.join(accepted, ["author_id", "d"], "left").select(
        "author_id", "d",
        F.when(F.col("day_added") > 0,
               F.least(F.lit(1.0), F.coalesce(F.col("accepted"), F.lit(0)) / F.col("day_added"))).otherwise(F.lit(0.0)).alias("day_share"),
    )
    per_commit = c.filter(F.col("pr_id").isNotNull()).join(share, ["author_id", "d"], "left")
    g = per_commit.groupBy("pr_id").agg(
        F.sum(F.col("added") * F.coalesce(F.col("day_share"), F.lit(0.0))).alias("_ai"),
        F.sum("added").alias("_all"),
    )
    return g.select("pr_id", X.ratio("_ai", "_all").alias("ai_generated_pct"))


def derive_recovery_time(staged: DataFrame) -> DataFrame:
    """Failure to the next strictly later success in the same repository and environment.

    A forward as-of join done in two bounded steps so no window holds all
    events of one repository: a window per (repository, environment, day)
    finds a later success on the same day; a window over one row per
    (repository, environment, day) finds the first success on a later day.
    Both run back in time, so each row only adds to the minimum so far. Only
    days with a failure are joined to their deploys. Rows without a
    repository, environment or time never match.
    """
    ev = staged.select(
        "deploy_id", "repository_id", "environment", "created_at", F.to_date("created_at").alias("_day"),
        F.coalesce(F.col("status").isin("failure", "rolled_back"), F.lit(False)).alias("is_failure_event"),
        (F.col("status") == "success").alias("_ok"),
    )
    place = ["repository_id", "environment"]
    success = F.min(F.when(F.col("_ok"), F.col("created_at")))
    # Of deploys at the same time, successes come last, so no failure sees them.
    same_day = Window.partitionBy(*place, "_day").orderBy(F.desc("created_at"), "_ok").rowsBetween(Window.unboundedPreceding, -1)
    later_day = Window.partitionBy(*place).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = ev.where("is_failure_event OR _ok").groupBy(*place, "_day").agg(success.alias("_first"), F.max("is_failure_event").alias("_failed"))
    days = days.withColumn("_later", F.min("_first").over(later_day)).where("_failed").drop("_first", "_failed")
    j = ev.withColumn("_same", success.over(same_day)).join(days, [*place, "_day"], "left")
    matchable = (
        F.col("is_failure_event") & F.col("repository_id").isNotNull()
        & F.col("environment").isNotNull() & F.col("created_at").isNotNull()
    )
    restored = F.when(matchable, F.coalesce("_same", "_later"))
    return j.select(
        "deploy_id", "is_failure_event", restored.alias("restored_at"),
        X.floor_minutes_between(F.col("created_at"), restored).alias("recovery_time_minutes"),
    )


def active_contributors(repos: DataFrame, commits: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct commit authors per repository with commits dated in ``[start, end]``."""
    in_window = distinct_commits(commits.drop("message")).filter(F.to_date("committed_at").between(F.lit(start), F.lit(end)))
    counts = in_window.groupBy("repository_id").agg(F.count_distinct("author_id").alias("_n"))
    return repos.select("repository_id").join(counts, "repository_id", "left").select(
        "repository_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("active_contributors")
    )


def active_contributors_approx(commits: DataFrame, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Distinct authors per repository and month: a sketch, exact for small counts.

    HyperLogLog++ estimates every group in one pass; groups estimated below
    ``exact_below`` (far above where the sketch can be off by half) are then
    recounted exactly, which is cheap because those groups are small.
    """
    c = commits.filter(F.col("author_id").isNotNull()).select(
        "repository_id", F.trunc(F.to_date("committed_at"), "month").alias("month"), "author_id"
    )
    months = commits.select("repository_id", F.trunc(F.to_date("committed_at"), "month").alias("month")).distinct()
    est = c.groupBy("repository_id", "month").agg(F.approx_count_distinct("author_id", rsd).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select("repository_id", "month")
    exact = c.join(small, ["repository_id", "month"], "left_semi").groupBy("repository_id", "month").agg(
        F.count_distinct("author_id").alias("_exact")
    )
    j = months.join(est, ["repository_id", "month"], "left").join(exact, ["repository_id", "month"], "left")
    return j.select(
        "repository_id", "month",
        F.coalesce("_exact", "_est", F.lit(0)).cast("bigint").alias("approx_authors"),
    )


def assistant_usage_summary(usage: DataFrame) -> DataFrame:
    """Monthly assistant usage per tool from the latest re-pull of each engineer-day."""
    u = latest_usage(usage)
    g = u.groupBy("tool", F.trunc("usage_date", "month").alias("month")).agg(
        F.count_distinct("engineer_id").alias("engineers"),
        F.sum("suggestions_shown").cast("bigint").alias("suggestions_shown"),
        F.sum("suggestions_accepted").cast("bigint").alias("suggestions_accepted"),
        F.sum("lines_accepted").cast("bigint").alias("lines_accepted"),
    )
    return g.select(
        "tool", "month", "engineers", "suggestions_shown", "suggestions_accepted",
        X.ratio("suggestions_accepted", "suggestions_shown").alias("acceptance_rate"), "lines_accepted",
    )


PHASES = ("coding", "pr_creation", "review_wait", "revisions", "delivery")


def lead_time_breakdown(pulls_now: DataFrame, commits: DataFrame, reviews: DataFrame, staged: DataFrame) -> DataFrame:
    """Average minutes of each lead-time phase over merged pull requests.

    Milestones per pull request: first commit, last commit at or before opening,
    opening, first review, final approval, first production deploy. Each phase
    averages over the pulls that have both of its milestones.
    """
    merged = pulls_now.filter(F.col("state") == "merged").select("pr_id", "opened_at")
    cm = distinct_commits(commits.drop("message")).filter(F.col("pr_id").isNotNull()).join(merged, "pr_id").groupBy("pr_id").agg(
        F.min("committed_at").alias("m1"),
        F.max(F.when(F.col("committed_at") <= F.col("opened_at"), F.col("committed_at"))).alias("m2"),
    )
    rv = review_summary(reviews).select("pr_id", F.col("first_review_at").alias("m4"), F.col("final_approval_at").alias("m5"))
    dp = staged.filter((F.col("environment") == "production") & F.col("pr_id").isNotNull()).groupBy("pr_id").agg(
        F.min("created_at").alias("m6")
    )
    m = merged.withColumnRenamed("opened_at", "m3").join(cm, "pr_id", "left").join(rv, "pr_id", "left").join(dp, "pr_id", "left")

    def minutes(a: str, b: str):
        return F.timestamp_diff("MICROSECOND", F.col(a), F.col(b)) / F.lit(60_000_000.0)

    pairs = list(zip(PHASES, ("m1", "m2", "m3", "m4", "m5"), ("m2", "m3", "m4", "m5", "m6")))
    aggs = []
    for name, a, b in pairs:
        d = minutes(a, b)
        aggs += [F.count(d).alias(f"{name}_n"), F.avg(d).alias(f"{name}_avg")]
    g = m.agg(*aggs)
    total = sum((F.coalesce(F.col(f"{p}_avg"), F.lit(0.0)) for p in PHASES), F.lit(0.0))
    rows = F.array(*[
        F.struct(F.lit(p).alias("phase"), F.col(f"{p}_n").alias("n_pulls"), F.col(f"{p}_avg").alias("avg_minutes"),
                 F.try_divide(F.col(f"{p}_avg"), total).alias("share"))
        for p in PHASES
    ])
    return g.select(F.inline(rows))
