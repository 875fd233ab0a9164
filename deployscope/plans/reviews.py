"""How pull requests move through review, whom the reviews depend on, and where saved hours went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.operators import staging as S
from deployscope.operators.derive import derive_recovery_time
from deployscope.operators.quantiles import count_values, mean, percentile
from deployscope.session import run_folder
from deployscope.sources.tables import read_tables

_HOUR = 3.6e9  # in microseconds


def _hours(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(_HOUR)


# --- steps between events ---------------------------------------------------------------------


def pull_events(pulls: DataFrame, commits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every event of every known pull request: pr_id, at, place (order at equal times), event."""
    now = S.current_pulls(pulls.select("pr_id", "opened_at", "merged_at", "closed_at", "_ingested_at"))
    pushed = S.distinct_commits(commits.select("sha", "pr_id", "committed_at", "_ingested_at")).select(
        "pr_id", F.col("committed_at").alias("at"), F.lit(1).alias("place"), F.lit("commit").alias("event"))
    reviewed = S.distinct_reviews(reviews.select("review_id", "pr_id", "state", "submitted_at", "_ingested_at")).select(
        "pr_id", F.col("submitted_at").alias("at"), F.lit(2).alias("place"), F.lower("state").alias("event"))
    others = pushed.unionByName(reviewed).where("pr_id IS NOT NULL").join(now.select("pr_id"), "pr_id", "left_semi")
    steps = [("opened_at", 0, "opened"), ("merged_at", 3, "merged"), ("closed_at", 4, "closed")]
    own = F.array(*(F.struct(F.col(c).alias("at"), F.lit(place).alias("place"), F.lit(name).alias("event")) for c, place, name in steps))
    happened = F.filter(own, lambda e: e["at"].isNotNull() & ((e["event"] != "closed") | F.col("merged_at").isNull()))
    return now.select("pr_id", F.inline(happened)).unionByName(others.where("at IS NOT NULL"))


def compute_review_loop_flow(pulls: DataFrame, commits: DataFrame, reviews: DataFrame, cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    """Steps from each kind of event to the next, with the pull requests that take them and the hours between.

    Steps are counted per duration before the figures of a kind of step meet in one task.
    """
    order = Window.partitionBy("pr_id").orderBy("at", "place", "event")
    opened = F.min(F.when(F.col("event") == "opened", F.col("at"))).over(Window.partitionBy("pr_id"))
    steps = pull_events(pulls, commits, reviews).select(
        "pr_id", X.period(opened.cast("date"), cutoff).alias("period"), F.col("event").alias("from_event"),
        F.coalesce(F.lead("event").over(order), F.lit("end")).alias("to_event"),
        F.timestamp_diff("MICROSECOND", "at", F.lead("at").over(order)).alias("micros"))
    kind = ["period", "from_event", "to_event"]
    times = count_values(steps, kind, "micros").groupBy(*kind).agg(
        F.sum("n_rows").alias("n_steps"), mean("micros").alias("avg"), percentile("micros", 0.5).alias("median"))
    users = steps.groupBy(*kind, "pr_id").agg(F.lit(1).alias("one")).groupBy(*kind).agg(F.count("*").alias("n_pulls"))
    return times.join(users, kind).select(
        *kind, "n_steps", "n_pulls", (F.col("avg") / _HOUR).alias("avg_hours"), (F.col("median") / _HOUR).alias("median_hours"))


def review_loop_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """How pull requests move between writing, review and rework, before and after the AI cutoff."""
    return compute_review_loop_flow(*read_tables(spark, base_dir, "pulls", "commits", "reviews"))


# --- dependence on reviewers ------------------------------------------------------------------

DAMPING = 0.85
#: Steps between two stored results.
STEPS = 5
PRECISION = 1e-10


def review_links(pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Authors and the others who reviewed their pull requests: author, reviewer, n_pulls, share of the author's links."""
    now = S.current_pulls(pulls.select("pr_id", "author_id", "merged_at", "closed_at", "_ingested_at"))
    seen = S.distinct_reviews(reviews.select("review_id", "pr_id", "reviewer_id", "state", "_ingested_at"))
    pairs = (seen.join(now, "pr_id").where("author_id <> reviewer_id")
             .groupBy(F.col("author_id").alias("author"), F.col("reviewer_id").alias("reviewer"), "pr_id").agg(F.lit(1).alias("one"))
             .groupBy("author", "reviewer").agg(F.count("*").alias("n_pulls")))
    return pairs.withColumn("share", F.col("n_pulls") / F.sum("n_pulls").over(Window.partitionBy("author")))


def dependence(links: DataFrame, folder: str) -> DataFrame:
    """PageRank of everyone in a stored table of links: engineer_id, dependence.

    Who has no reviewers passes dependence on to all alike. That only scales
    the ranks, so the steps leave it out and the last line makes up for it.
    Each round of steps is stored in ``folder`` and begins with the scale at
    which the equation holds in sum; rounds go on until no rank moves.
    """
    spark = links.sparkSession
    ends = F.array(F.struct(F.col("author").alias("engineer_id"), F.lit(1).alias("passes")),
                   F.struct(F.col("reviewer").alias("engineer_id"), F.lit(0).alias("passes")))
    people = links.select(F.inline(ends)).groupBy("engineer_id").agg(F.max("passes").alias("passes"))
    people.withColumns({"rank": F.lit(1.0), "before": F.lit(0.0)}).write.mode("errorifexists").parquet(f"{folder}/0")
    turn = 0
    while True:
        ranks = spark.read.parquet(f"{folder}/{turn}")
        n, total, passed_on, moved = ranks.agg(
            F.count("*"), F.sum("rank"), F.sum(F.col("rank") * F.col("passes")), F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()
        if not n or moved < PRECISION:
            return ranks.select("engineer_id", (F.col("rank") / F.lit(total)).alias("dependence"))
        scaled = F.col("rank") * (n / (total - DAMPING * passed_on))
        step = ranks.select("engineer_id", "passes", scaled.alias("rank"), scaled.alias("before"))
        for _ in range(STEPS):
            received = step.join(links.select(F.col("author").alias("engineer_id"), "reviewer", "share"), "engineer_id").groupBy(
                F.col("reviewer").alias("engineer_id")).agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
            step = step.join(received, "engineer_id", "left").select(
                "engineer_id", "passes", (1 + DAMPING * F.coalesce("received", F.lit(0.0))).alias("rank"), "before")
        turn += 1
        step.write.mode("errorifexists").parquet(f"{folder}/{turn}")


def compute_review_dependence(pulls: DataFrame, reviews: DataFrame, folder: str) -> DataFrame:
    """Everyone with a link, what they reviewed, and how much of the review flow depends on them."""
    review_links(pulls, reviews).write.mode("errorifexists").parquet(f"{folder}/links")
    links = pulls.sparkSession.read.parquet(f"{folder}/links")
    reviewed = links.groupBy(F.col("reviewer").alias("engineer_id")).agg(F.sum("n_pulls").alias("pulls"), F.count("*").alias("authors"))
    return dependence(links, f"{folder}/ranks").join(reviewed, "engineer_id", "left").select(
        "engineer_id", F.coalesce("pulls", F.lit(0)).cast("bigint").alias("n_pulls_reviewed"),
        F.coalesce("authors", F.lit(0)).cast("bigint").alias("n_authors"), "dependence")


def review_dependence_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engineers by how much of the organisation's review flow depends on them."""
    return compute_review_dependence(*read_tables(spark, base_dir, "pulls", "reviews"), run_folder(spark, "review_dependence_rank"))


# --- where saved hours went -------------------------------------------------------------------

PHASES = {"coding": ("begun_at", "opened_at"), "review_wait": ("opened_at", "reviewed_at"), "revisions": ("reviewed_at", "merged_at"),
          "delivery": ("merged_at", "deployed_at"), "recovery": ("deployed_at", "working_at"), "total": ("begun_at", "working_at")}


def first_deploys(merged: DataFrame, feed: DataFrame) -> DataFrame:
    """Per merged pull request its first production deploy: pr_id, deployed_at, and working_at, when it ran without failure."""
    staged = S.staged_deploys(feed).where((F.col("environment") == "production") & ~F.coalesce(F.col("status") == "in_progress", F.lit(False)))
    restored = derive_recovery_time(staged).select("deploy_id", "is_failure_event", "restored_at")
    deploys = staged.where("pr_id IS NOT NULL").select("pr_id", "deploy_id", F.col("created_at").alias("deployed_at")).join(restored, "deploy_id")
    working = F.when(F.col("is_failure_event"), F.col("restored_at")).otherwise(F.col("deployed_at"))
    return (merged.select("pr_id", "merged_at").join(deploys, "pr_id").where("deployed_at >= merged_at").groupBy("pr_id")
            .agg(F.min(F.struct("deployed_at", "deploy_id", working.alias("working_at"))).alias("first"))
            .select("pr_id", "first.deployed_at", "first.working_at"))


def compute_ai_time_balance(pulls: DataFrame, commits: DataFrame, reviews: DataFrame, feed: DataFrame, repos: DataFrame,
                            cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    """Mean hours of each phase from first commit to working release, before and after a repository adopted AI.

    Only merged pull requests of adopting repositories that reached production count.
    """
    adopting = repos.where("ai_adoption_level <> 'none'").select("repository_id", "squad", F.coalesce("adoption_date", F.lit(cutoff)).alias("adopted"))
    now = S.current_pulls(pulls.select("pr_id", "repository_id", "opened_at", "merged_at", "closed_at", "_ingested_at"))
    merged = now.where("merged_at IS NOT NULL").join(adopting, "repository_id").select("pr_id", "squad", "adopted", "opened_at", "merged_at")
    written = (S.distinct_commits(commits.select("sha", "pr_id", "committed_at", "_ingested_at")).where("pr_id IS NOT NULL")
               .groupBy("pr_id").agg(F.min("committed_at").alias("written_at")))
    seen = (S.distinct_reviews(reviews.select("review_id", "pr_id", "state", "submitted_at", "_ingested_at"))
            .join(merged.select("pr_id", "opened_at", "merged_at"), "pr_id").where("submitted_at BETWEEN opened_at AND merged_at")
            .groupBy("pr_id").agg(F.min("submitted_at").alias("seen_at")))
    points = (merged.join(first_deploys(merged, feed), "pr_id").where("working_at IS NOT NULL")
              .join(written, "pr_id", "left").join(seen, "pr_id", "left")
              .withColumns({"begun_at": F.least("written_at", "opened_at"), "reviewed_at": F.coalesce("seen_at", "merged_at")}))
    after = F.to_date("opened_at") >= F.col("adopted")
    phases = F.array(*(F.struct(F.lit(name).alias("phase"), _hours(start, end).alias("hours")) for name, (start, end) in PHASES.items()))
    return (points.select("squad", after.alias("after"), F.inline(phases)).groupBy("squad", "phase").agg(
        F.count_if(~F.col("after")).alias("n_before"), F.count_if("after").alias("n_after"),
        F.avg(F.when(~F.col("after"), F.col("hours"))).alias("avg_h_before"), F.avg(F.when(F.col("after"), F.col("hours"))).alias("avg_h_after"))
        .withColumn("change_h", F.col("avg_h_after") - F.col("avg_h_before")))


def ai_time_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the hours that AI saves in coding reach production, per squad."""
    return compute_ai_time_balance(*read_tables(spark, base_dir, "pulls", "commits", "reviews", "deploy_feed", "repositories"))
