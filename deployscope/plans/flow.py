"""Following work from issue to production: time to market, review audit, review backlog, failure worklist."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope.functions import expressions as X
from deployscope.operators import staging as S
from deployscope.operators.derive import branch_issue_key
from deployscope.operators.joins import left_join_skip_nulls, null_safe_join
from deployscope.plans.star import load_wide
from deployscope.session import run_folder
from deployscope.sources.tables import read_tables

_HOUR, _DAY = 3.6e9, 8.64e10  # in microseconds


# --- issues -----------------------------------------------------------------------------------


def compute_issue_time_to_market(issues: DataFrame, pulls: DataFrame, feed: DataFrame) -> DataFrame:
    """When each issue's first change went live, and where tracker and production disagree."""
    now = S.current_issues(issues.select("issue_key", "issue_type", "status", "created_at", "resolved_at", "_ingested_at"))
    linked = S.current_pulls(pulls.select("pr_id", "branch", "merged_at", "closed_at", "_ingested_at")).select(
        "pr_id", branch_issue_key(F.col("branch")).alias("issue_key")).filter(F.col("issue_key").isNotNull())
    live = S.staged_deploys(feed).filter(
        (F.col("environment") == "production") & (F.col("status") == "success") & F.col("pr_id").isNotNull()
    ).select("pr_id", F.col("created_at").alias("deployed_at"))
    first_live = (linked.join(live, "pr_id").join(now.select("issue_key", "created_at"), "issue_key")
                  .filter(F.col("deployed_at") >= F.col("created_at")).groupBy("issue_key").agg(F.min("deployed_at").alias("live_at")))
    n_pulls = linked.groupBy("issue_key").agg(F.count(F.lit(1)).alias("n_pulls"))
    done, is_live = F.col("status") == "Done", F.col("live_at").isNotNull()
    return now.join(n_pulls, "issue_key", "left").join(first_live, "issue_key", "left").select(
        "issue_key", "issue_type", "status", F.coalesce("n_pulls", F.lit(0)).cast("bigint").alias("n_pulls"), "live_at",
        (F.timestamp_diff("MICROSECOND", "created_at", "live_at") / F.lit(_HOUR)).alias("hours_to_market"),
        F.when(done & ~is_live & (F.col("n_pulls") > 0), "done_not_live").when(is_live & ~done, "live_not_done").alias("mismatch"))


def issue_time_to_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tracker issue followed to its first production deploy."""
    return compute_issue_time_to_market(*read_tables(spark, base_dir, "issues", "pulls", "deploy_feed"))


# --- review audit -----------------------------------------------------------------------------


def compute_release_review_audit(feed: DataFrame, pulls: DataFrame, reviews: DataFrame, commits: DataFrame) -> DataFrame:
    """The first review fault of every production deploy, or ``ok``.

    Reviews and commits are reduced to one row per pull request before they
    meet the deploys. Someone unknown never counts as another person.
    """
    now = S.current_pulls(pulls.select("pr_id", "author_id", "merged_at", "closed_at", "_ingested_at")).drop("closed_at", "_ingested_at")
    merged = now.filter(F.col("merged_at").isNotNull())
    by_other = F.coalesce(F.col("reviewer_id") != F.col("author_id"), F.lit(False))
    approvals = (S.distinct_reviews(reviews.select("review_id", "pr_id", "reviewer_id", "state", "submitted_at", "_ingested_at"))
                 .filter(F.col("state") == "APPROVED").join(merged, "pr_id").filter(F.col("submitted_at") <= F.col("merged_at"))
                 .groupBy("pr_id").agg(F.lit(True).alias("approved"), F.max(F.when(by_other, F.col("submitted_at"))).alias("approved_at")))
    changes = (S.distinct_commits(commits.select("sha", "pr_id", "committed_at", "_ingested_at"))
               .filter(F.col("pr_id").isNotNull()).join(merged, "pr_id").filter(F.col("committed_at") <= F.col("merged_at"))
               .groupBy("pr_id").agg(F.max("committed_at").alias("changed_at")))
    facts = now.withColumn("known", F.lit(True)).join(approvals, "pr_id", "left").join(changes, "pr_id", "left")
    deploys = S.staged_deploys(feed).filter(F.col("environment") == "production").select(
        "deploy_id", "pr_id", F.col("created_at").alias("deployed_at"))
    finding = (F.when(F.col("known").isNull(), "no_pull_request")
               .when(F.col("merged_at").isNull() | (F.col("merged_at") > F.col("deployed_at")), "not_merged")
               .when(F.col("approved").isNull(), "not_approved")
               .when(F.col("approved_at").isNull(), "self_approved")
               .when(F.col("changed_at") > F.col("approved_at"), "changed_after_approval")
               .otherwise("ok"))
    return left_join_skip_nulls(deploys, facts, "pr_id").select("deploy_id", "pr_id", "deployed_at", finding.alias("finding"))


def release_review_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every production deploy was properly reviewed."""
    return compute_release_review_audit(*read_tables(spark, base_dir, "deploy_feed", "pulls", "reviews", "commits"))


# --- review backlog ---------------------------------------------------------------------------


def compute_review_backlog(pulls: DataFrame, reviews: DataFrame, repos: DataFrame) -> DataFrame:
    """Open and unreviewed pull requests per squad at the end of each date, with their mean age.

    A pull request adds to the stock on the day it opens and leaves it on the
    day it ends, so the stock is a running sum over one row per squad and day.
    """
    now = S.current_pulls(pulls.select("pr_id", "repository_id", "opened_at", "merged_at", "closed_at", "_ingested_at"))
    reviewed = (S.distinct_reviews(reviews.select("review_id", "pr_id", "state", "submitted_at", "_ingested_at"))
                .groupBy("pr_id").agg(F.to_date(F.min("submitted_at")).alias("reviewed")))
    opened = F.to_date("opened_at")
    spans = now.join(repos.select("repository_id", "squad"), "repository_id", "left").join(reviewed, "pr_id", "left").select(
        "squad", opened.alias("opened"), F.to_date(F.least("merged_at", "closed_at")).alias("ended"), "reviewed",
        F.timestamp_diff("MICROSECOND", X.ntz(dt.date(1970, 1, 1)), "opened_at").cast("decimal(20,0)").alias("at"))
    spans = spans.withColumn("waited_until", F.least("ended", "reviewed"))

    def event(day: str, open_: int, unreviewed: int, counts):
        return F.when(counts, F.struct(F.col(day).alias("date"), F.lit(open_).alias("open"), F.lit(unreviewed).alias("unreviewed"),
                                       (F.col("at") * open_).cast("decimal(20,0)").alias("at")))

    stays = F.coalesce(F.col("ended") > F.col("opened"), F.lit(True))
    waits = F.coalesce(F.col("waited_until") > F.col("opened"), F.lit(True))
    events = F.array(event("opened", 1, 0, stays), event("ended", -1, 0, stays & F.col("ended").isNotNull()),
                     event("opened", 0, 1, waits), event("waited_until", 0, -1, waits & F.col("waited_until").isNotNull()))
    moves = spans.select("squad", F.inline(F.filter(events, lambda e: e.isNotNull()))).groupBy("squad", "date").agg(
        *[F.sum(c).alias(c) for c in ("open", "unreviewed", "at")])
    squads = spans.groupBy("squad").agg(F.min("opened").alias("first"), F.max("opened").alias("last"))
    every = Window.partitionBy()  # one row per squad
    frame = squads.select("squad", F.min("first").over(every).alias("first"), F.max("last").over(every).alias("last")).select(
        "squad", F.explode(F.sequence("first", "last")).alias("date"))
    so_far = Window.partitionBy("squad").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    stock = null_safe_join(frame, moves, ["squad", "date"], "left").select(
        "squad", "date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("open", "unreviewed", "at")])
    midnight = (F.datediff("date", F.lit(dt.date(1970, 1, 1))) + 1).cast("decimal(20,0)") * F.lit(int(_DAY))
    return stock.select(
        "squad", "date", F.col("open").cast("bigint").alias("open_pulls"), F.col("unreviewed").cast("bigint").alias("unreviewed_pulls"),
        F.try_divide((midnight * F.col("open") - F.col("at")).cast("double"), F.col("open") * F.lit(_DAY)).alias("avg_age_days"))


def review_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stock of open and unreviewed pull requests per squad."""
    return compute_review_backlog(*read_tables(spark, base_dir, "pulls", "reviews", "repositories"))


# --- failure worklist -------------------------------------------------------------------------

_CRITICALITY = ("critical", "high", "medium", "low")


def compute_failure_triage(wide: DataFrame) -> DataFrame:
    """Failed production deploys of each squad and month in the order to look into them.

    Positions are counted inside narrow bands of criticality and AI share, then
    moved on by the failures in the bands before, so no task sorts a whole squad.
    """
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, _CRITICALITY)), F.col("criticality_level")), F.lit(0))
    group = ["scenario", "month", "squad"]
    band = [*group, "urgency", "share"]
    failed = wide.filter("is_failure").withColumns({
        "month": X.month_of_key("time_id"), "urgency": F.when(rank == 0, len(_CRITICALITY) + 1).otherwise(rank).cast("int"),
        "share": F.floor(F.col("ai_generated_pct") * 100)})
    before = Window.partitionBy(*group).orderBy("urgency", F.desc_nulls_last("share")).rowsBetween(Window.unboundedPreceding, -1)
    bands = failed.groupBy(*band).count().select(*band, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*band).orderBy(F.desc_nulls_last("ai_generated_pct"), "deploy_id"))
    return null_safe_join(failed.withColumn("within", within), bands, band).select(
        *group, (F.col("before") + F.col("within")).cast("int").alias("position"), "deploy_id", "pr_number", "pr_title", "repo_name",
        "criticality_level", "github_username", "ai_generated_pct", X.hours("pr_review_time_minutes").alias("review_time_h"),
        "num_comments_review", "num_revisions_requested", "deploy_status")


def failure_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly worklist of each squad's failed production deploys, which are stored once for both of its steps."""
    failed = f"{run_folder(spark, 'failure_triage')}/failed"
    load_wide(spark, base_dir).filter("is_failure").write.mode("errorifexists").parquet(failed)
    return compute_failure_triage(spark.read.parquet(failed))
