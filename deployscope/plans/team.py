"""Team-level delivery analyses over the raw feeds: sprints, reviewers, issues, assistant use.

These answer the questions the dashboard raises one level down — which sprint
of a board shipped what, whether AI adoption piles review work on a few
reviewers, how long tracker issues take to close, and whether engineers who
accept more assistant code merge faster. Every measure is aggregated to a
small key (reviewer-month, engineer-month, issue type) before any join, so
joins move one row per key rather than raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.operators import calendar as cal
from deployscope.operators import derive as D
from deployscope.operators import staging as S
from deployscope.operators.quantiles import count_values, mean, percentile
from deployscope.plans.star import load_wide
from deployscope.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _hours2(minutes: Column) -> Column:
    """Minutes as hours to two decimals; the value is first cut to nine decimals so
    that a figure lying exactly on a half is not tipped either way by the last bit."""
    return X.round_half_up(F.round(X.hours(minutes), 9), 2)


# --- board sprints ------------------------------------------------------------------------------


def compute_board_sprint_delivery(wide: DataFrame, sprints: DataFrame) -> DataFrame:
    """DORA measures of each board's real sprints, from its squad's production deploys.

    A board is the squad of the same name. Each calendar date belongs to the
    board sprint that ``sprint_days`` puts on it (the latest start wins an
    overlap), so a deploy lands in exactly one sprint of its squad's board, or
    in none between sprints. Deploy frequency divides successes by the
    weekdays actually assigned to the sprint.
    """
    days = cal.sprint_days(sprints)
    sprint_days = days.groupBy("board", "sprint_id", "sprint_number", "sprint_name").agg(
        F.min("date_full").alias("first_date"),
        F.max("date_full").alias("last_date"),
        F.greatest(F.lit(1), F.count_if(X.is_weekday("date_full"))).cast("int").alias("business_days"),
    )
    on_day = days.select(F.col("board").alias("squad"), "date_full", "sprint_id")
    deploys = wide.join(on_day, ["squad", "date_full"])
    fail = F.col("is_failure")
    g = deploys.groupBy("scenario", F.col("squad").alias("board"), "sprint_id").agg(
        F.count(F.lit(1)).alias("n_deploys"),
        F.count_if(F.col("deploy_status") == "success").alias("n_success"),
        F.count_if(fail).alias("n_failures"),
        F.avg("lead_time_minutes").alias("_lead"),
        F.avg(F.when(fail, F.col("recovery_time_minutes"))).alias("_rec"),
    )
    rate = X.ratio("n_success", "business_days")
    return g.join(sprint_days, ["board", "sprint_id"]).select(
        "scenario", "board", "sprint_id", "sprint_number", "sprint_name", "first_date", "last_date", "business_days",
        "n_deploys", "n_success", "n_failures",
        X.round_half_up(rate, 3).alias("deploys_per_business_day"),
        X.dora_tier(rate, "frequency").alias("frequency_class"),
        X.round_half_up(X.pct("n_failures", "n_deploys"), 2).alias("cfr_pct"),
        X.round_half_up(X.hours("_lead"), 2).alias("avg_lead_time_h"),
        X.round_half_up(X.hours("_rec"), 2).alias("avg_recovery_h"),
    )


def board_sprint_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploys, frequency, failure rate, lead time and recovery per board sprint."""
    return compute_board_sprint_delivery(load_wide(spark, base_dir).withColumn("date_full", F.to_date("timestamp_deploy")),
                                         _t(spark, base_dir, "sprints"))


# --- reviewers ----------------------------------------------------------------------------------


def compute_review_load_per_reviewer(reviews: DataFrame, pulls: DataFrame, engineers: DataFrame) -> DataFrame:
    """Reviews, comments, approvals and change requests per reviewer and month.

    Each review counts once (its latest delivery) in the month it was
    submitted. ``ai_author_reviews`` counts reviews of pull requests whose
    author uses AI tools; ``share_of_squad`` is the reviewer's part of all
    reviews done by the reviewer's squad that month, so a rising top share
    shows review work concentrating on few people.
    """
    r = S.distinct_reviews(reviews.drop("body")).filter(F.col("reviewer_id").isNotNull() & F.col("submitted_at").isNotNull())
    authors = S.current_pulls(pulls, "author_id").select("pr_id", "author_id")
    ai_users = engineers.select(F.col("engineer_id").alias("author_id"), F.col("uses_ai_tools").alias("_ai_author"))
    r = r.join(authors, "pr_id", "left").join(ai_users, "author_id", "left")
    g = r.groupBy("reviewer_id", X.month_start(F.to_date("submitted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("pr_id").alias("prs_reviewed"),
        F.sum(F.coalesce(F.col("comment_count"), F.lit(0))).cast("bigint").alias("comments"),
        F.count_if(F.col("state") == "APPROVED").alias("approvals"),
        F.count_if(F.col("state") == "CHANGES_REQUESTED").alias("changes_requested"),
        F.count_if(F.coalesce(F.col("_ai_author"), F.lit(False))).alias("ai_author_reviews"),
    )
    squads = engineers.select(F.col("engineer_id").alias("reviewer_id"), "squad")
    g = g.join(squads, "reviewer_id", "left")
    # One row per reviewer-month here, so the window holds a squad's reviewers of one month.
    squad_total = F.sum("reviews").over(Window.partitionBy("squad", "month"))
    return g.select(
        "reviewer_id", "squad", "month", "reviews", "prs_reviewed", "comments", "approvals", "changes_requested",
        "ai_author_reviews", X.round_half_up(F.col("reviews") / squad_total * F.lit(100.0), 2).alias("share_of_squad_pct"),
    )


def review_load_per_reviewer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review work per reviewer and month, and each reviewer's share of the squad's reviews."""
    return compute_review_load_per_reviewer(
        _t(spark, base_dir, "reviews"), _t(spark, base_dir, "pulls"), _t(spark, base_dir, "engineers")
    )


def compute_reviewer_turnaround(reviews: DataFrame, pulls: DataFrame) -> DataFrame:
    """Hours from a pull request's opening to each reviewer's first review of it.

    Per (pull request, reviewer) the earliest submitted review counts once,
    in the month it was submitted; first reviews stamped before the opening
    are left out of the times but counted in ``n_prs``. Per reviewer and month:
    pull requests first reviewed, mean, median and 90th percentile hours.
    """
    r = S.distinct_reviews(reviews.drop("body")).filter(F.col("reviewer_id").isNotNull() & F.col("submitted_at").isNotNull())
    first = r.groupBy("pr_id", "reviewer_id").agg(F.min("submitted_at").alias("first_review_at"))
    opened = S.current_pulls(pulls, "opened_at").select("pr_id", "opened_at")
    minutes = X.floor_minutes_between("opened_at", "first_review_at")
    rows = first.join(opened, "pr_id", "left").select(
        "reviewer_id", X.month_start(F.to_date("first_review_at")).alias("month"),
        F.when(minutes >= 0, minutes).alias("wait_min"),
    )
    keys = ["reviewer_id", "month"]
    return count_values(rows, keys, "wait_min").groupBy(*keys).agg(
        F.sum("n_rows").alias("n_prs"), mean("wait_min").alias("_avg"), percentile("wait_min", [0.5, 0.9]).alias("_q"),
    ).select(
        *keys, "n_prs",
        _hours2(F.col("_avg")).alias("avg_wait_h"),
        _hours2(F.col("_q")[0]).alias("median_wait_h"),
        _hours2(F.col("_q")[1]).alias("p90_wait_h"),
    )


def reviewer_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reviewer and month, how long pull requests waited for that reviewer's first review."""
    return compute_reviewer_turnaround(_t(spark, base_dir, "reviews"), _t(spark, base_dir, "pulls"))


def last_commit_before_review(reviews: DataFrame, commits: DataFrame) -> DataFrame:
    """Each review with the time of its pull request's latest commit at or before it.

    A backward as-of join in two bounded steps, so no window holds every event
    of a busy pull request: a running maximum over commits and reviews per
    (pull request, hour) — commits ordered ahead of reviews at the same
    instant — finds an earlier commit in the same hour; a window over one row
    per (pull request, hour) carries the latest commit of earlier hours.
    """
    r = S.distinct_reviews(reviews.drop("body")).filter(F.col("pr_id").isNotNull() & F.col("submitted_at").isNotNull()).select(
        "review_id", "pr_id", "reviewer_id", F.col("submitted_at").alias("ts"), F.lit(1).alias("_kind")
    )
    c = S.distinct_commits(commits.drop("message")).filter(F.col("pr_id").isNotNull() & F.col("committed_at").isNotNull()).select(
        F.lit(None).cast("bigint").alias("review_id"), "pr_id", F.lit(None).cast("bigint").alias("reviewer_id"),
        F.col("committed_at").alias("ts"), F.lit(0).alias("_kind"),
    )
    ev = r.unionByName(c).withColumn(
        "_hour", F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "ts") / F.lit(3_600_000_000))
    )
    commit_ts = F.when(F.col("_kind") == 0, F.col("ts"))
    same_hour = Window.partitionBy("pr_id", "_hour").orderBy("ts", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("_same", F.max(commit_ts).over(same_hour))
    hours = ev.groupBy("pr_id", "_hour").agg(F.max(commit_ts).alias("_last_in_hour"))
    earlier = Window.partitionBy("pr_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_before", F.max("_last_in_hour").over(earlier)).drop("_last_in_hour")
    reviewed = ev.filter(F.col("_kind") == 1).join(hours, ["pr_id", "_hour"], "left")
    return reviewed.select(
        "review_id", "pr_id", "reviewer_id", F.col("ts").alias("submitted_at"),
        F.coalesce("_same", "_before").alias("last_commit_at"),
    )


def compute_review_wait_after_push(reviews: DataFrame, commits: DataFrame) -> DataFrame:
    """Per reviewer and month: hours from the last commit before each review to the review.

    Reviews with no earlier commit on their pull request count in
    ``n_reviews`` but not in the times. Small waits mean reviewers answer
    pushes quickly; large ones separate reviewer delay from author rework.
    """
    rows = last_commit_before_review(reviews, commits).filter(F.col("reviewer_id").isNotNull()).select(
        "reviewer_id", X.month_start(F.to_date("submitted_at")).alias("month"),
        X.floor_minutes_between("last_commit_at", "submitted_at").alias("wait_min"),
    )
    keys = ["reviewer_id", "month"]
    after_commit = F.when(F.col("wait_min").isNotNull(), F.col("n_rows")).otherwise(0)
    return count_values(rows, keys, "wait_min").groupBy(*keys).agg(
        F.sum("n_rows").alias("n_reviews"), F.sum(after_commit).alias("n_after_commit"),
        mean("wait_min").alias("_avg"), percentile("wait_min", [0.5, 0.9]).alias("_q"),
    ).select(
        *keys, "n_reviews", "n_after_commit",
        _hours2(F.col("_avg")).alias("avg_wait_h"),
        _hours2(F.col("_q")[0]).alias("median_wait_h"),
        _hours2(F.col("_q")[1]).alias("p90_wait_h"),
    )


def review_wait_after_push(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from a pull request's latest commit to each review of it, per reviewer and month."""
    return compute_review_wait_after_push(_t(spark, base_dir, "reviews"), _t(spark, base_dir, "commits"))


# --- tracker issues -----------------------------------------------------------------------------


def compute_issue_cycle_time(issues: DataFrame, sprints: DataFrame, pulls: DataFrame) -> DataFrame:
    """Created-to-resolved hours of tracker issues per type, priority and board.

    Each issue is taken in its current state. Cycle time is whole minutes from
    creation to resolution, in hours; unresolved issues, and resolutions stamped
    before creation, count in ``n_issues`` but not in the times. The board is
    that of the issue's sprint (null without one). ``n_with_pull_request``
    counts issues that some current pull request's branch names.
    """
    cur = S.current_issues(issues, "issue_type", "status", "priority", "sprint_id", "created_at")
    boards = sprints.select("sprint_id", "board")
    linked = D.link_pulls_to_issues(S.current_pulls(pulls, "branch"), cur).filter("issue_found").select(
        F.col("branch_key").alias("issue_key")
    ).distinct().withColumn("_has_pr", F.lit(True))
    minutes = X.floor_minutes_between("created_at", "resolved_at")
    rows = cur.join(boards, "sprint_id", "left").join(linked, "issue_key", "left").select(
        "issue_type", "priority", "board",
        F.coalesce("_has_pr", F.lit(False)).alias("_has_pr"),
        F.col("resolved_at").isNotNull().alias("_resolved"),
        F.when(minutes >= 0, minutes).alias("cycle_min"),
    )
    keys = ["issue_type", "priority", "board"]
    counts = count_values(rows, keys, "cycle_min", F.count_if("_resolved").alias("_resolved"), F.count_if("_has_pr").alias("_has_pr"))
    return counts.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_issues"),
        F.sum("_resolved").alias("n_resolved"),
        F.sum("_has_pr").alias("n_with_pull_request"),
        mean("cycle_min").alias("_avg"), percentile("cycle_min", [0.5, 0.9]).alias("_q"),
    ).select(
        *keys, "n_issues", "n_resolved", "n_with_pull_request",
        _hours2(F.col("_avg")).alias("avg_cycle_h"),
        _hours2(F.col("_q")[0]).alias("median_cycle_h"),
        _hours2(F.col("_q")[1]).alias("p90_cycle_h"),
    )


def issue_cycle_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issue counts and cycle times per issue type, priority and board."""
    return compute_issue_cycle_time(_t(spark, base_dir, "issues"), _t(spark, base_dir, "sprints"), _t(spark, base_dir, "pulls"))


def compute_sprint_carryover(issues: DataFrame, sprints: DataFrame, cutoff=None) -> DataFrame:
    """Per board sprint: issues planned, finished by the sprint's last day, and carried over.

    Each issue is taken in its current state and counted in the sprint it
    names. It is finished in the sprint when its resolution falls on or before
    the sprint's end date; anything else — resolved later or still open — is
    carried over. ``period`` places the sprint before or after the AI cutoff by
    its start date, so completion can be compared across adoption.
    """
    cutoff = cutoff or C.AI_CUTOFF
    cur = S.current_issues(issues, "issue_type", "sprint_id").select("issue_key", "issue_type", "sprint_id", "resolved_at")
    sp = sprints.select("sprint_id", "board", "sprint_number", "sprint_name", "start_date", "end_date")
    j = cur.join(sp, "sprint_id")
    done = F.col("resolved_at").isNotNull() & (F.to_date("resolved_at") <= F.col("end_date"))
    g = j.groupBy("board", "sprint_id", "sprint_number", "sprint_name", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.count_if(done).alias("n_done_in_sprint"),
        F.count_if(F.col("issue_type") == "Bug").alias("n_bugs"),
    )
    return g.select(
        "board", "sprint_id", "sprint_number", "sprint_name", "start_date", "end_date",
        X.period("start_date", cutoff).alias("period"),
        "n_issues", "n_done_in_sprint", (F.col("n_issues") - F.col("n_done_in_sprint")).alias("n_carried_over"),
        "n_bugs", X.round_half_up(X.pct("n_done_in_sprint", "n_issues"), 2).alias("completion_pct"),
    )


def sprint_carryover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues finished within each board sprint and those carried past its end."""
    return compute_sprint_carryover(_t(spark, base_dir, "issues"), _t(spark, base_dir, "sprints"))


# --- assistant use against speed ----------------------------------------------------------------


def compute_engineer_ai_usage_vs_speed(usage: DataFrame, pulls: DataFrame, commits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per engineer and month: assistant use next to the speed of their merged pull requests.

    Usage is the latest figure per engineer, day and tool, summed per month.
    Pull requests count in the month they merged, for their author:
    ``avg_commit_to_merge_h`` runs from the first commit to the merge and
    ``avg_review_time_h`` from opening to the final approval. An engineer-month
    with only one side keeps nulls (or zero counts) for the other.
    """
    u = S.latest_usage(usage).groupBy("engineer_id", X.month_start("usage_date").alias("month")).agg(
        F.sum("suggestions_shown").cast("bigint").alias("suggestions_shown"),
        F.sum("suggestions_accepted").cast("bigint").alias("suggestions_accepted"),
        F.sum("lines_accepted").cast("bigint").alias("lines_accepted"),
    )
    now = S.current_pulls(pulls, "author_id", "opened_at")
    merged = now.filter(F.col("merged_at").isNotNull() & F.col("author_id").isNotNull()).select("pr_id", "author_id", "merged_at")
    review = D.derive_review_metrics(now, reviews).select("pr_id", "review_time_minutes")
    prs = merged.join(D.first_commit_per_pr(commits), "pr_id", "left").join(review, "pr_id", "left")
    to_merge = X.floor_minutes_between("first_commit_at", "merged_at")
    p = prs.groupBy(F.col("author_id").alias("engineer_id"), X.month_start(F.to_date("merged_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.avg(F.when(to_merge >= 0, to_merge)).alias("_merge"),
        F.avg("review_time_minutes").alias("_review"),
    )
    j = u.join(p, ["engineer_id", "month"], "full")
    return j.select(
        "engineer_id", "month", "suggestions_shown", "suggestions_accepted",
        X.round_half_up(X.pct("suggestions_accepted", "suggestions_shown"), 2).alias("acceptance_pct"),
        "lines_accepted", F.coalesce("merged_prs", F.lit(0)).alias("merged_prs"),
        _hours2(F.col("_merge")).alias("avg_commit_to_merge_h"),
        _hours2(F.col("_review")).alias("avg_review_time_h"),
    )


def engineer_ai_usage_vs_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assistant acceptance per engineer-month beside their pull requests' merge and review times."""
    return compute_engineer_ai_usage_vs_speed(
        _t(spark, base_dir, "assistant_usage"), _t(spark, base_dir, "pulls"),
        _t(spark, base_dir, "commits"), _t(spark, base_dir, "reviews"),
    )
