"""Combinations of circumstances under which production deploys fail more often than usual."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope.functions import expressions as X
from deployscope.plans.star import production_deploys
from deployscope.sources.tables import read_tables

LONGEST = 3
LEAST_SHARE = 0.01
#: Standard deviations by which failures must exceed those expected.
DEVIATIONS = 3
STORED = ("ai_adoption_level", "criticality_level", "deploy_trigger", "seniority_level", "service_type", "tech_stack")
CIRCUMSTANCES = sorted([*STORED, "ai_band", "friday_evening"])


def circumstances(facts: DataFrame, repos: DataFrame, engineers: DataFrame) -> DataFrame:
    """Production deploys and failures per scenario and set of circumstances (``items``, as name=value by name)."""
    columns = ["deploy_id", "scenario", "repository_id", "engineer_id", "timestamp_deploy", "environment", "is_rollback", "deploy_status",
               "deploy_trigger", "ai_generated_pct"]
    deploys = (production_deploys(facts.select(*columns))
               .join(repos.select("repository_id", "ai_adoption_level", "criticality_level", "service_type", "tech_stack"), "repository_id")
               .join(engineers.select("engineer_id", "seniority_level"), "engineer_id"))
    evening = (F.weekday("timestamp_deploy") == 4) & (F.hour("timestamp_deploy") >= 17)
    values = deploys.withColumns({"ai_band": X.ai_band(), "friday_evening": F.when(evening, "yes").when(~evening, "no"), "failed": X.is_failure().cast("int")})
    counted = values.groupBy("scenario", *CIRCUMSTANCES).agg(F.count("*").alias("n"), F.sum("failed").alias("failed"))
    items = F.array_compact(F.array(*(F.concat(F.lit(f"{name}="), name) for name in CIRCUMSTANCES)))
    return counted.select("scenario", items.alias("items"), "n", "failed")


def _subsets(items: Column, sizes: range, most: int) -> Column:
    """All sub-lists of a list of at most ``most`` items, in its order."""
    chosen = [F.array(*(F.get(items, F.lit(i)) for i in places)) for size in sizes for places in combinations(range(most), size)]
    return F.filter(F.array(*chosen), lambda s: ~F.exists(s, lambda i: i.isNull()))


def compute_failure_patterns(rows: DataFrame) -> DataFrame:
    """Patterns of up to three circumstances with clearly more failures than every part of them.

    Deploys are counted per full set of circumstances before the sets are
    expanded, so the work follows the different sets, not the deploys.
    """
    totals = rows.groupBy("scenario").agg(F.sum("n").alias("all"), (F.sum("failed") / F.sum("n")).alias("usual"))
    found = (rows.select("scenario", "n", "failed", F.explode(_subsets(F.col("items"), range(1, LONGEST + 1), len(CIRCUMSTANCES))).alias("items"))
             .groupBy("scenario", "items").agg(F.sum("n").alias("n_deploys"), F.sum("failed").alias("n_failures"))
             .withColumn("failure_rate", F.col("n_failures") / F.col("n_deploys")))
    expected = F.col("n_deploys") * F.col("usual")
    risky = found.join(totals, "scenario").withColumn("excess_failures", F.col("n_failures") - expected).where(
        (F.col("n_deploys") >= LEAST_SHARE * F.col("all"))
        & (F.col("excess_failures") > DEVIATIONS * F.sqrt(expected * (1 - F.col("usual")))))
    parts = risky.select("scenario", F.col("items").alias("whole"), "failure_rate", F.explode(_subsets(F.col("items"), range(1, LONGEST), LONGEST)).alias("items"))
    matched = parts.where("size(items) < size(whole)").join(
        found.select("scenario", "items", F.col("failure_rate").alias("part_rate")), ["scenario", "items"])
    explained = matched.where("part_rate >= failure_rate").select("scenario", F.col("whole").alias("items"))
    return risky.join(explained, ["scenario", "items"], "left_anti").select(
        "scenario", F.array_join("items", " & ").alias("pattern"), "n_deploys", "n_failures", "failure_rate", "excess_failures")


def failure_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circumstances that go with failing production deploys, as leads for root-cause analysis."""
    return compute_failure_patterns(circumstances(*read_tables(spark, base_dir, "deploy_facts", "repositories", "engineers")))
