"""The DORA metric queries, per scenario, over the exported deploy fact.

Each query filters one population, groups by its keys and applies named
measures in one partial/final aggregate. Medians and 95th percentiles are exact
interpolated quantiles over minutes, converted to hours afterwards; they are
taken from counts per minute, so a task never holds all rows of a group.

Conflicting definitions are kept as the source defines them:
``is_failure`` (rollback or status ``failure``), ``is_incident`` (adds status
``rolled_back``) and rollback-only failure, passed where a query needs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.operators.quantiles import count_values, mean, percentile
from deployscope.plans.star import distinct_deploys, production_deploys
from deployscope.sources.tables import read_table


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "deploy_facts")


def _repos(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "repositories")


def _date():
    return F.to_date("timestamp_deploy")


# --- per-deploy labels ------------------------------------------------------------------


def compute_failure_flags(facts: DataFrame) -> DataFrame:
    return distinct_deploys(facts).select(
        "deploy_id",
        X.is_failure().alias("is_failure"),
        X.is_incident().alias("is_incident"),
        X.rollback_flag().alias("is_rollback_only"),
        F.col("recovery_time_minutes").isNotNull().alias("has_recovery"),
    )


def failure_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deploy flagged under the three failure definitions."""
    return compute_failure_flags(_facts(spark, base_dir))


def ai_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deploy's AI share with its left-closed band."""
    return distinct_deploys(_facts(spark, base_dir)).select(
        "deploy_id", "ai_generated_pct", X.ai_band("ai_generated_pct").alias("ai_band")
    )


def ai_band_right_closed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deploy's AI share with the dashboard's right-closed band."""
    return distinct_deploys(_facts(spark, base_dir)).select(
        "deploy_id", "ai_generated_pct", X.ai_band_right_closed("ai_generated_pct").alias("ai_band")
    )


# --- the six metric queries -------------------------------------------------------------


def compute_deployment_frequency(facts: DataFrame, repos: DataFrame) -> DataFrame:
    """Production successes per squad over the scenario's business dates.

    Business dates are the distinct Monday-to-Friday dates with any deploy in
    any environment, orphans included; that count needs no deduplication, so it
    is taken straight from the scan.
    """
    days = (
        facts.select("scenario", _date().alias("d"))
        .filter(X.is_weekday("d"))
        .groupBy("scenario")
        .agg(F.count_distinct("d").alias("business_dates"))
    )
    per_squad = (
        production_deploys(facts)
        .join(repos.select("repository_id", "squad"), "repository_id")
        .groupBy("scenario", "squad")
        .agg(
            F.count(F.lit(1)).alias("total_deploys"),
            F.count_if(F.col("deploy_status") == "success").alias("success_deploys"),
        )
    )
    rate = X.ratio("success_deploys", "business_dates")
    return per_squad.join(days, "scenario", "left").select(
        "scenario", "squad", "total_deploys", "success_deploys",
        X.round_half_up(rate, 3).alias("deploys_per_business_day"),
        X.dora_tier(rate, "frequency").alias("dora_class"),
    )


def deployment_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful production deploys per business day and squad, with the DORA tier."""
    return compute_deployment_frequency(_facts(spark, base_dir), _repos(spark, base_dir))


def compute_lead_time(facts: DataFrame, cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    rows = production_deploys(facts).withColumn("period", X.period(_date(), cutoff))
    keys = ["scenario", "period"]
    g = count_values(rows, keys, "lead_time_minutes").groupBy(*keys).agg(
        F.sum("n_rows").alias("n_deploys"), mean("lead_time_minutes").alias("_avg"),
        percentile("lead_time_minutes", [0.5, 0.95]).alias("_q"),
    )
    avg_h = X.hours("_avg")
    return g.select(
        "scenario", "period", "n_deploys",
        X.round_half_up(avg_h, 2).alias("avg_lead_time_h"),
        X.round_half_up(X.hours(F.col("_q")[0]), 2).alias("median_lead_time_h"),
        X.round_half_up(X.hours(F.col("_q")[1]), 2).alias("p95_lead_time_h"),
        X.dora_tier(avg_h, "hours").alias("dora_class"),
    )


def lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production lead time before and after the AI cutoff: mean, median, p95, tier."""
    return compute_lead_time(_facts(spark, base_dir))


def compute_change_failure_rate(facts: DataFrame) -> DataFrame:
    g = (
        production_deploys(facts)
        .withColumn("ai_band", X.ai_band("ai_generated_pct"))
        .groupBy("scenario", "ai_band")
        .agg(F.count(F.lit(1)).alias("total_deploys"), F.count_if(X.is_failure()).alias("failed_deploys"))
    )
    frac = X.ratio("failed_deploys", "total_deploys")
    return g.select(
        "scenario", "ai_band", "total_deploys", "failed_deploys",
        X.round_half_up(frac * F.lit(100.0), 2).alias("cfr_pct"),
        X.dora_tier(frac, "fraction").alias("dora_class"),
    )


def change_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production change failure rate per AI-share band, with the DORA tier."""
    return compute_change_failure_rate(_facts(spark, base_dir))


def incidents(facts: DataFrame) -> DataFrame:
    """Incidents in every environment, each deploy once."""
    return distinct_deploys(facts.filter(X.is_incident()))


def compute_time_to_recovery(facts: DataFrame, repos: DataFrame) -> DataFrame:
    rows = incidents(facts.filter(F.col("recovery_time_minutes").isNotNull())).join(
        repos.select("repository_id", "criticality_level"), "repository_id"
    )
    keys = ["scenario", "criticality_level"]
    g = count_values(rows, keys, "recovery_time_minutes").groupBy(*keys).agg(
        F.sum("n_rows").alias("total_incidents"),
        mean("recovery_time_minutes").alias("_avg"),
        percentile("recovery_time_minutes", 0.5).alias("_med"),
        F.max("recovery_time_minutes").alias("_max"),
    )
    avg_h = X.hours("_avg")
    return g.select(
        "scenario", "criticality_level", "total_incidents",
        X.round_half_up("_avg", 1).alias("avg_mttr_min"),
        X.round_half_up(avg_h, 2).alias("avg_mttr_h"),
        X.round_half_up(X.hours("_med"), 2).alias("median_mttr_h"),
        X.round_half_up(X.hours("_max"), 2).alias("max_mttr_h"),
        X.dora_tier(avg_h, "hours").alias("dora_class"),
    )


def time_to_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recovery time of incidents in every environment by repository criticality."""
    return compute_time_to_recovery(_facts(spark, base_dir), _repos(spark, base_dir))


def compute_ai_impact(facts: DataFrame) -> DataFrame:
    g = (
        production_deploys(facts)
        .withColumn("ai_band", X.ai_band("ai_generated_pct"))
        .groupBy("scenario", "ai_band")
        .agg(
            F.count(F.lit(1)).alias("n_deploys"),
            F.avg("lead_time_minutes").alias("_lead"),
            F.avg("pr_review_time_minutes").alias("_review"),
            F.avg("num_comments_review").alias("_comments"),
            F.avg("num_revisions_requested").alias("_revisions"),
            F.count_if(X.is_failure()).alias("_failures"),
        )
    )
    return g.select(
        "scenario", "ai_band", "n_deploys",
        X.round_half_up(X.hours("_lead"), 2).alias("avg_lead_time_h"),
        X.round_half_up(X.hours("_review"), 2).alias("avg_review_time_h"),
        X.round_half_up("_comments", 1).alias("avg_comments"),
        X.round_half_up("_revisions", 1).alias("avg_revisions"),
        X.round_half_up(X.pct("_failures", "n_deploys"), 2).alias("failure_rate_pct"),
    )


def ai_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed, review load and failure rate of production deploys per AI-share band."""
    return compute_ai_impact(_facts(spark, base_dir))


def compute_balance_score(facts: DataFrame, failure: str = "failure", rounding: tuple = (2, 3, 3, 2)) -> DataFrame:
    """Monthly velocity over instability for production deploys.

    With ``f = deploys / 30``, ``s = 1 / mean lead hours``, ``h = 1 - failure
    share`` and ``r = 1 / mean rollback recovery hours`` the score is
    ``(f * s) / ((1 - h) * (1 / r))``, kept in that order; it is null when ``r``
    is null or the divisor is zero. ``failure`` is ``failure`` (rollback or
    status failure) or ``rollback`` (rollbacks only).
    """
    fail = X.is_failure() if failure == "failure" else X.rollback_flag()
    d = _date()
    g = (
        production_deploys(facts)
        .groupBy("scenario", F.year(d).alias("year"), F.month(d).alias("month_number"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("lead_time_minutes").alias("_lead"),
            F.count_if(fail).alias("_fail"),
            F.avg(F.when(X.rollback_flag(), F.col("recovery_time_minutes"))).alias("_rec"),
        )
    )
    f = F.col("_n") / F.lit(30.0)
    s = F.try_divide(F.lit(1.0), X.hours("_lead"))
    h = F.lit(1.0) - X.ratio("_fail", "_n")
    r = F.try_divide(F.lit(1.0), X.hours("_rec"))
    score = F.try_divide(f * s, (F.lit(1.0) - h) * F.try_divide(F.lit(1.0), r))
    rf, rs, rh, rb = rounding
    return g.select(
        "scenario", "year", "month_number",
        X.round_half_up(f, rf).alias("deploy_freq"),
        X.round_half_up(s, rs).alias("speed_score"),
        X.round_half_up(h, rh).alias("stability_score"),
        X.round_half_up(score, rb).alias("dora_balance_score"),
        score.alias("_score"),
    )


def balance_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly DORA balance score of production deploys."""
    return compute_balance_score(_facts(spark, base_dir)).drop("_score")


def balance_score_rollbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The balance score counting only rollbacks as failures, all measures to 2 places."""
    return compute_balance_score(_facts(spark, base_dir), failure="rollback", rounding=(2, 2, 2, 2)).drop("_score")


def balance_status(score):
    """> 2 excellent, >= 1 healthy, >= 0.5 attention, below critical; null stays null."""
    return (
        F.when(score > 2, "excellent")
        .when(score >= 1, "healthy")
        .when(score >= 0.5, "attention")
        .when(score.isNotNull(), "critical")
    )


def balance_score_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's balance score with its status label (from the unrounded score)."""
    g = compute_balance_score(_facts(spark, base_dir))
    return g.select(
        "scenario", "year", "month_number", "dora_balance_score",
        balance_status(F.col("_score")).alias("status"),
    )


def compute_dora_classify(facts: DataFrame, weekdays: int = C.WEEKDAYS_IN_DATA) -> DataFrame:
    g = (
        production_deploys(facts)
        .groupBy("scenario", "repository_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("deploy_status") == "success").alias("_ok"),
            F.avg("lead_time_minutes").alias("_lead"),
            F.count_if(X.is_failure()).alias("_fail"),
            F.avg(F.when(X.is_failure(), F.col("recovery_time_minutes"))).alias("_rec"),
        )
    )
    metrics = [
        ("deploy_freq", F.col("_ok") / F.lit(float(weekdays)), "frequency"),
        ("lead_time_h", X.hours("_lead"), "hours"),
        ("cfr", X.ratio("_fail", "_n"), "fraction"),
        ("mttr_h", X.hours("_rec"), "hours"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), v.alias("value"), X.dora_tier(v, kind).alias("tier"))
            for name, v, kind in metrics
        ]
    )
    return g.select("scenario", "repository_id", F.inline(rows))


def dora_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each repository's four DORA metrics with their tiers."""
    return compute_dora_classify(_facts(spark, base_dir))


# --- design-document variants -----------------------------------------------------------


def compute_weekly_deployment_frequency(facts: DataFrame, repos: DataFrame) -> DataFrame:
    """Successes on business days per calendar year, ISO week and squad, over five.

    The year is the calendar year and the week is ISO, so 30-31 December can
    fall into week 1 of the same year; that grouping is intended.
    """
    d = _date()
    ok = production_deploys(facts).filter((F.col("deploy_status") == "success") & X.is_weekday(d))
    return (
        ok.join(repos.select("repository_id", "squad"), "repository_id")
        .groupBy("scenario", F.year(d).alias("year"), F.weekofyear(d).alias("week_number"), "squad")
        .agg(F.count(F.lit(1)).alias("total_deploys"))
        .withColumn("deploys_per_day", F.col("total_deploys") / F.lit(5.0))
    )


def weekly_deployment_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful production business-day deploys per ISO week and squad, over five."""
    return compute_weekly_deployment_frequency(_facts(spark, base_dir), _repos(spark, base_dir))


def compute_lead_time_by_squad_adoption(facts: DataFrame, repos: DataFrame) -> DataFrame:
    rows = production_deploys(facts).join(repos.select("repository_id", "squad", "ai_adoption_level"), "repository_id")
    keys = ["scenario", "squad", "ai_adoption_level"]
    g = count_values(rows, keys, "lead_time_minutes").groupBy(*keys).agg(
        mean("lead_time_minutes").alias("_avg"), percentile("lead_time_minutes", [0.5, 0.95]).alias("_q"),
    )
    return g.select(
        "scenario", "squad", "ai_adoption_level",
        X.round_half_up("_avg", 2).alias("avg_lead_time_min"),
        X.round_half_up(X.hours("_avg"), 2).alias("avg_lead_time_hours"),
        F.col("_q")[0].alias("median_lead_time"),
        F.col("_q")[1].alias("p95_lead_time"),
    )


def lead_time_by_squad_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production lead time by squad and repository AI adoption level."""
    return compute_lead_time_by_squad_adoption(_facts(spark, base_dir), _repos(spark, base_dir))


def compute_monthly_cfr_by_ai_band(facts: DataFrame) -> DataFrame:
    d = _date()
    g = (
        production_deploys(facts)
        .groupBy(
            "scenario", F.year(d).alias("year"), F.month(d).alias("month_number"),
            X.month_name(d).alias("month_name"), X.ai_band("ai_generated_pct").alias("ai_segment"),
        )
        .agg(F.count(F.lit(1)).alias("total_deploys"), F.count_if(X.is_failure()).alias("failed_deploys"))
    )
    return g.withColumn(
        "change_failure_rate_pct", X.round_half_up(X.pct("failed_deploys", "total_deploys"), 2)
    )


def monthly_cfr_by_ai_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly production change failure rate per AI-share band."""
    return compute_monthly_cfr_by_ai_band(_facts(spark, base_dir))


def compute_mttr_by_repository(facts: DataFrame, repos: DataFrame) -> DataFrame:
    g = (
        incidents(facts)
        .join(repos.select("repository_id", "repo_name", "criticality_level", "ai_adoption_level"), "repository_id")
        .groupBy("scenario", "repo_name", "criticality_level", "ai_adoption_level")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.avg("recovery_time_minutes").alias("_avg"),
            F.max("recovery_time_minutes").alias("_max"),
            F.min("recovery_time_minutes").alias("_min"),
        )
    )
    return g.select(
        "scenario", "repo_name", "criticality_level", "ai_adoption_level", "total_incidents",
        X.round_half_up("_avg", 2).alias("avg_mttr_minutes"),
        X.round_half_up(X.hours("_avg"), 2).alias("avg_mttr_hours"),
        X.round_half_up(X.hours("_max"), 2).alias("max_mttr_hours"),
        X.round_half_up(X.hours("_min"), 2).alias("min_mttr_hours"),
    )


def mttr_by_repository(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recovery statistics of incidents in every environment per repository."""
    return compute_mttr_by_repository(_facts(spark, base_dir), _repos(spark, base_dir))


def compute_ai_impact_rollbacks(facts: DataFrame) -> DataFrame:
    rb = X.rollback_flag()
    g = (
        distinct_deploys(facts)
        .withColumn("ai_band", X.ai_band("ai_generated_pct"))
        .groupBy("scenario", "ai_band")
        .agg(
            F.count(F.lit(1)).alias("total_deploys"),
            F.avg("lead_time_minutes").alias("_lead"),
            F.avg("pr_review_time_minutes").alias("_review"),
            F.avg("num_comments_review").alias("_comments"),
            F.avg("num_revisions_requested").alias("_revisions"),
            F.count_if(rb).alias("_rollbacks"),
            F.avg(F.when(rb, F.col("recovery_time_minutes"))).alias("_rec"),
        )
    )
    return g.select(
        "scenario", "ai_band", "total_deploys",
        X.round_half_up(X.hours("_lead"), 1).alias("avg_lead_time_hours"),
        X.round_half_up(X.hours("_review"), 1).alias("avg_review_time_hours"),
        X.round_half_up("_comments", 1).alias("avg_comments"),
        X.round_half_up("_revisions", 1).alias("avg_revisions"),
        X.round_half_up(X.pct("_rollbacks", "total_deploys"), 1).alias("failure_rate_pct"),
        X.round_half_up(X.hours("_rec"), 1).alias("avg_mttr_hours"),
    )


def ai_impact_rollbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed, review load, rollback rate and rollback recovery per AI band, all environments."""
    return compute_ai_impact_rollbacks(_facts(spark, base_dir))
