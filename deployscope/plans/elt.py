"""Table-level staging, derivation and dimension jobs over the raw feeds.

Each function takes ``(spark, base_dir)``, reads the tables it needs and
returns one DataFrame; jobs that must store something write under the
session's store folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.operators import calendar as cal
from deployscope.operators import derive as D
from deployscope.operators import dimensions as dims
from deployscope.operators import staging as S
from deployscope.plans.star import production_deploys, with_date
from deployscope.session import run_folder
from deployscope.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --- deployment documents ------------------------------------------------------------------


def stage_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deployment document typed into columns; nothing removed."""
    return S.stage_typed(_t(spark, base_dir, "deploy_feed"))


def split_valid_and_rejected(feed: DataFrame, staging_path: str, quarantine_path: str) -> None:
    """Write valid documents to the staging store and rejects, with reasons, to quarantine."""
    checked = S.reject_reasons(S.parse_deploy_feed(feed))
    cols = [*S.STAGED_COLUMNS]
    checked.filter("is_valid").select(*cols).write.mode("errorifexists").parquet(staging_path)
    checked.filter(~F.col("is_valid")).select(*cols, "reasons").write.mode("errorifexists").parquet(quarantine_path)


def stage_reject_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the deployment feed into staged rows and quarantined rejects; return both."""
    root = run_folder(spark, "stage_reject_invalid")
    staging, quarantine = f"{root}/staging", f"{root}/quarantine"
    split_valid_and_rejected(_t(spark, base_dir, "deploy_feed"), staging, quarantine)
    valid = spark.read.parquet(staging).select(
        "event_id", "deploy_id", F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("reasons")
    )
    rejected = spark.read.parquet(quarantine).select("event_id", "deploy_id", F.lit(False).alias("is_valid"), "reasons")
    return valid.unionByName(rejected)


def staged(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return S.staged_deploys(_t(spark, base_dir, "deploy_feed"), *columns)


def compute_deploy_enrichment(staged_deploys: DataFrame, repos: DataFrame, cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    """Date key, AI exposure and Friday-evening flag for staged deploys."""
    adopting = repos.select("repository_id", (F.col("ai_adoption_level") != "none").alias("_adopts"))
    j = staged_deploys.join(adopting, "repository_id", "left")
    ts = F.col("created_at")
    return j.select(
        "deploy_id", X.time_key(ts).alias("time_id"), F.col("status").alias("deploy_status"),
        (F.coalesce(F.col("_adopts"), F.lit(False)) & (F.to_date(ts) >= F.lit(cutoff))).alias("is_ai_exposed"),
        ((F.weekday(ts) == 4) & (F.hour(ts) >= 17)).alias("is_friday_evening"),
    )


def deploy_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged deploys with date key, AI exposure and Friday-evening flags."""
    return compute_deploy_enrichment(staged(spark, base_dir), _t(spark, base_dir, "repositories"))


# --- pulls, issues, commits, reviews ---------------------------------------------------------------


def stage_deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every pull request."""
    return S.current_pulls(_t(spark, base_dir, "pulls"))


def link_pulls_to_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current pull request linked to the issue named in its branch."""
    return D.link_pulls_to_issues(S.current_pulls(_t(spark, base_dir, "pulls"), "branch"),
                                  S.current_issues(_t(spark, base_dir, "issues"), "issue_type", "status", "priority"))


def derive_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staged deploy: first commit of its pull request and minutes to the deploy."""
    return D.derive_lead_time(staged(spark, base_dir), _t(spark, base_dir, "commits"))


def derive_review_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current pull request: time to final approval and review counts."""
    return D.derive_review_metrics(S.current_pulls(_t(spark, base_dir, "pulls"), "opened_at"), _t(spark, base_dir, "reviews"))


def derive_change_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pull request: commits and lines added and removed."""
    return D.derive_change_volume(_t(spark, base_dir, "commits"))


def derive_ai_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pull request: AI-generated share from assistant usage."""
    return D.derive_ai_share(_t(spark, base_dir, "commits"), _t(spark, base_dir, "assistant_usage"))


def derive_recovery_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staged deploy: time to the next success after a failure."""
    return D.derive_recovery_time(staged(spark, base_dir, "repository_id", "environment", "status", "created_at"))


def active_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct commit authors per repository in the 90 days up to 2025-12-31."""
    end = C.DATA_END
    return D.active_contributors(
        _t(spark, base_dir, "repositories"), _t(spark, base_dir, "commits"), end - dt.timedelta(days=89), end
    )


def active_contributors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct commit authors per repository and month."""
    return D.active_contributors_approx(_t(spark, base_dir, "commits"))


def assistant_usage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly coding-assistant usage per tool."""
    return D.assistant_usage_summary(_t(spark, base_dir, "assistant_usage"))


def lead_time_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average lead-time phases of merged pull requests."""
    return D.lead_time_breakdown(
        S.current_pulls(_t(spark, base_dir, "pulls"), "state", "opened_at"), _t(spark, base_dir, "commits"),
        _t(spark, base_dir, "reviews"), staged(spark, base_dir),
    )


def compute_lead_time_quantiles_approx(facts: DataFrame, accuracy: int = 10_000, cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    """Median and p95 lead time per period from a quantile sketch.

    ``percentile_approx`` with accuracy ``a`` has rank error at most ``1 / a``;
    10,000 keeps it far inside 1% while the sketch stays a few kilobytes per group.
    """
    prod = with_date(production_deploys(facts)).filter(F.col("lead_time_minutes").isNotNull())
    g = prod.groupBy("scenario", X.period("date_full", cutoff).alias("period")).agg(
        F.count(F.lit(1)).alias("n_deploys"),
        F.percentile_approx("lead_time_minutes", [0.5, 0.95], accuracy).alias("_q"),
    )
    return g.select(
        "scenario", "period", "n_deploys",
        F.col("_q")[0].cast("double").alias("approx_median_min"), F.col("_q")[1].cast("double").alias("approx_p95_min"),
    )


def lead_time_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate production lead-time median and p95 before and after the cutoff."""
    return compute_lead_time_quantiles_approx(_t(spark, base_dir, "deploy_facts"))


# --- rosters and calendar -------------------------------------------------------------------------


def repository_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repository dimension from the repository list."""
    return dims.repository_dimension(_t(spark, base_dir, "repositories"))


def engineer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The engineer dimension from the roster."""
    return dims.engineer_dimension(_t(spark, base_dir, "engineers"))


def classify_criticality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A criticality level for every repository, with where it came from."""
    return dims.classify_criticality(_t(spark, base_dir, "repositories"))


def calendar_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar dimension over every day from the first to the last deploy."""
    return cal.calendar_spanning(_t(spark, base_dir, "deploy_facts"), "timestamp_deploy")


def assign_sprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each board's sprint on every date of 2024-2025."""
    return cal.assign_sprints(_t(spark, base_dir, "sprints"))


def business_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekdays in each sprint."""
    return cal.sprint_business_days(_t(spark, base_dir, "sprints"))
