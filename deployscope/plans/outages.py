"""How long production outages last, counting those that are still open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.plans.star import production_deploys
from deployscope.sources.tables import read_tables

GROUP = ["scenario", "criticality_level", "period"]


def outages(facts: DataFrame, repos: DataFrame, cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    """Failed production deploys with ``minutes``, how long each lasted, or has lasted if ``open``.

    The clock stands at the latest deploy of all. Outages without a recovery
    and without a start drop out.
    """
    columns = ["deploy_id", "scenario", "time_id", "repository_id", "timestamp_deploy", "environment", "is_rollback", "deploy_status", "recovery_time_minutes"]
    now = facts.agg(F.max("timestamp_deploy")).first()[0]
    failed = production_deploys(facts.select(*columns)).where(X.is_failure()).join(repos.select("repository_id", "criticality_level"), "repository_id")
    so_far = F.timestamp_diff("MICROSECOND", "timestamp_deploy", X.ntz(now) if now else F.lit(None)) / 60e6
    return failed.select(
        "scenario", "criticality_level",
        F.when(F.col("time_id") < int(f"{cutoff:%Y%m%d}"), "pre").otherwise("post").alias("period"),
        F.col("recovery_time_minutes").isNull().alias("open"),
        F.coalesce("recovery_time_minutes", so_far).alias("minutes")).where("minutes IS NOT NULL")


def survival(lasted: DataFrame, keys: list[str]) -> DataFrame:
    """Kaplan-Meier curve per group: ``down``, the share still down after each duration at which outages ended.

    Outages are counted per duration first, so a task orders a group's
    distinct durations, not its outages. Recoveries are whole
    minutes, so rounding down the age of open outages changes no comparison.
    """
    counts = lasted.groupBy(*keys, F.floor("minutes").alias("minutes")).agg(F.count("*").alias("n"), F.count_if(~F.col("open")).alias("ended"))
    at_least = Window.partitionBy(*keys).orderBy(F.desc("minutes"))
    up_to = Window.partitionBy(*keys).orderBy("minutes")
    return counts.withColumn("at_risk", F.sum("n").over(at_least)).withColumn(
        "down", F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to))


def compute_outage_duration(facts: DataFrame, repos: DataFrame) -> DataFrame:
    """Outages, open ones, shares still down after an hour, a day and a week, and the median duration."""

    def after(hours: int) -> Column:
        return F.coalesce(F.min(F.when(F.col("minutes") <= 60 * hours, F.col("down"))), F.lit(1.0)).alias(f"down_after_{hours}h")

    half = F.min(F.when((F.col("ended") > 0) & (F.col("down") <= 0.5 + 1e-9), F.col("minutes")))
    return survival(outages(facts, repos), GROUP).groupBy(*GROUP).agg(
        F.sum("n").alias("n_outages"), F.sum(F.col("n") - F.col("ended")).alias("n_open"),
        after(1), after(24), after(168), X.hours(half).alias("median_h"))


def outage_duration_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration of production outages by criticality, before and after the AI cutoff."""
    return compute_outage_duration(*read_tables(spark, base_dir, "deploy_facts", "repositories"))
