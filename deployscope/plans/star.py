"""The deploy star as queries see it: deduplicated facts and the production wide frame.

The exported fact may repeat a deploy as exact copies, so every query counts a
``deploy_id`` once. Deduplication runs after the production filter (copies are
identical, so the two commute) to shuffle less. Dimensions are joined by key;
they are small enough that Catalyst plans broadcast hash joins from their
measured size and falls back to sort-merge joins when they are not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.sources.tables import read_table

# Fact columns the wide frame carries, in order.
WIDE_FACT_COLUMNS = (
    "timestamp_deploy", "date_full", "lead_time_minutes", "recovery_time_minutes",
    "is_rollback", "is_hotfix", "ai_generated_pct", "pr_review_time_minutes",
    "num_comments_review", "num_approvals", "num_revisions_requested", "deploy_status",
    "deploy_trigger", "environment", "lines_added", "lines_removed", "pr_number", "pr_title",
)
# The public column list of the production wide frame.
WIDE_COLUMNS = (
    "deploy_id", "scenario", *WIDE_FACT_COLUMNS,
    "repo_name", "squad", "criticality_level", "ai_adoption_level", "ai_tool_used",
    "engineer_name", "github_username", "seniority_level", "uses_ai_tools",
    "is_failure", "is_after_ai", "ai_band",
)


# Columns that reports filter deploys by. Copies agree in them, so they can be part of the key.
FILTERED_COLUMNS = ("scenario", "timestamp_deploy", "is_rollback", "deploy_status")


def distinct_deploys(facts: DataFrame) -> DataFrame:
    """Each ``deploy_id`` once; repeats of a deploy are identical copies.

    With the columns that reports filter by in the key, Catalyst moves those
    filters below the deduplication, down to the scan.
    """
    return facts.dropDuplicates(["deploy_id", *(c for c in FILTERED_COLUMNS if c in facts.columns)])


def production_deploys(facts: DataFrame) -> DataFrame:
    """Production rows, each deploy once."""
    return distinct_deploys(facts.filter(X.is_production("environment")))


def with_date(facts: DataFrame) -> DataFrame:
    return facts.withColumn("date_full", F.to_date("timestamp_deploy"))


def wide_frame(
    facts: DataFrame,
    repos: DataFrame,
    engineers: DataFrame,
    cutoff: dt.date = C.AI_CUTOFF,
) -> DataFrame:
    """Production deploys inner-joined to their repository and engineer.

    Carries the repository's squad (never the engineer's), the dashboard's
    right-closed AI band, the failure flag and the post-cutoff flag, plus the
    repository attributes segment reports use (``tech_stack``, ``service_type``,
    ``adoption_date``) and the keys.
    """
    repo_cols = repos.select(
        "repository_id", "repo_name", "squad", "criticality_level", "ai_adoption_level",
        "ai_tool_used", "tech_stack", "service_type", "adoption_date",
    )
    eng_cols = engineers.select(
        "engineer_id", F.col("full_name").alias("engineer_name"), "github_username",
        "seniority_level", "uses_ai_tools",
    )
    prod = with_date(production_deploys(facts))
    joined = prod.join(repo_cols, "repository_id", "inner").join(eng_cols, "engineer_id", "inner")
    return joined.withColumns(
        {
            "is_failure": X.is_failure(),
            "is_after_ai": F.col("date_full") >= F.lit(cutoff),
            # The lowest band of this frame includes its lower edge.
            "ai_band": F.when(F.col("ai_generated_pct") == -0.01, "low").otherwise(X.ai_band_right_closed("ai_generated_pct")),
        }
    )


def load_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    facts, repos, engs = (read_table(spark, base_dir, n) for n in ("deploy_facts", "repositories", "engineers"))
    return wide_frame(facts, repos, engs)


def deploys_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production deploys with repository and engineer attributes, one row per deploy."""
    return load_wide(spark, base_dir).select(*WIDE_COLUMNS)


def slice_predicate(f: C.SliceFilter):
    """One boolean column for a dashboard slice; an empty list selects nothing."""
    cond = F.col("date_full").between(F.lit(f.start), F.lit(f.end))
    if f.squads is not None:
        cond = cond & (F.col("squad").isin(*f.squads) if f.squads else F.lit(False))
    if f.repos is not None:
        cond = cond & (F.col("repo_name").isin(*f.repos) if f.repos else F.lit(False))
    if f.ai_mode == "with_ai":
        cond = cond & (F.col("ai_adoption_level") != F.lit("none"))
    elif f.ai_mode == "without_ai":
        cond = cond & (F.col("ai_adoption_level") == F.lit("none"))
    elif f.ai_mode != "all":
        raise ValueError(f"unknown AI mode {f.ai_mode!r}")
    return F.coalesce(cond, F.lit(False))


def apply_slice(wide: DataFrame, f: C.SliceFilter) -> DataFrame:
    return wide.filter(slice_predicate(f))


def slice_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Payments and Growth slice, June 2024 to May 2025, repositories using AI."""
    f = C.SliceFilter(
        squads=("Payments", "Growth"), repos=None,
        start=dt.date(2024, 6, 1), end=dt.date(2025, 5, 31), ai_mode="with_ai",
    )
    return apply_slice(load_wide(spark, base_dir), f).select(
        "deploy_id", "scenario", "squad", "repo_name", "date_full", "ai_adoption_level"
    )


def preset_ranges(anchor: dt.date = C.DATA_END) -> list[tuple[str, dt.date, dt.date]]:
    """The dashboard's period presets as inclusive date ranges anchored on ``anchor``."""
    return [
        ("all", C.DATA_START, anchor),
        ("last_90_days", anchor - dt.timedelta(days=90), anchor),
        ("last_180_days", anchor - dt.timedelta(days=180), anchor),
        ("post_adoption", C.AI_CUTOFF, anchor),
        ("custom", dt.date(2024, 3, 1), dt.date(2024, 8, 31)),
    ]


def count_in_presets(wide: DataFrame, presets: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """Deploys per scenario in each preset range, in one aggregate pass."""
    aggs = [
        F.count_if(F.col("date_full").between(F.lit(s), F.lit(e))).alias(f"_p{i}")
        for i, (_, s, e) in enumerate(presets)
    ]
    per_scenario = wide.groupBy("scenario").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("preset"), F.lit(s).alias("start_date"),
                F.lit(e).alias("end_date"), F.col(f"_p{i}").alias("n_deploys"),
            )
            for i, (name, s, e) in enumerate(presets)
        ]
    )
    return per_scenario.select("scenario", F.inline(rows))


def period_presets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy counts per scenario for each period preset, anchored on 2025-12-31."""
    return count_in_presets(load_wide(spark, base_dir), preset_ranges())
