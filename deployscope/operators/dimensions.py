"""Repository and engineer dimensions built from the rosters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deployscope import config as C


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, key)


def repository_dimension(repos: DataFrame, cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    """Full name ``org/repo`` and an adoption date that is null for level ``none``."""
    adopted = F.when(F.col("ai_adoption_level") == "none", F.lit(None).cast("date")).otherwise(
        F.coalesce(F.col("adoption_date"), F.lit(cutoff))
    )
    return repos.select(
        "repository_id", "repo_name", F.concat(F.col("org"), F.lit("/"), F.col("repo_name")).alias("repo_full_name"),
        "squad", "tech_stack", "service_type", "criticality_level", "ai_adoption_level", "ai_tool_used",
        adopted.alias("adoption_date"), "creation_date",
    )


def handle_of(full_name: Column, width: int = 20) -> Column:
    """Lower-cased first initial plus last word of a name, cut to ``width`` characters."""
    words = F.split(F.trim(full_name), " +")
    first, last = F.element_at(words, 1), F.element_at(words, -1)
    return F.substring(F.lower(F.concat(F.substring(first, 1, 1), last)), 1, width)


def engineer_dimension(engineers: DataFrame, cutoff: dt.date = C.AI_CUTOFF) -> DataFrame:
    """Handle, role from seniority, and AI tool and date consistent with AI use."""
    uses = F.col("uses_ai_tools")
    return engineers.select(
        "engineer_id", "full_name", "github_username", handle_of(F.col("full_name")).alias("handle"),
        _lookup(C.ROLE_BY_SENIORITY, F.col("seniority_level")).alias("role"),
        "seniority_level", "squad", "uses_ai_tools",
        F.when(uses == F.lit(False), F.lit("none")).otherwise(F.col("ai_tool_name")).alias("ai_tool_name"),
        F.when(uses == F.lit(False), F.lit(None).cast("date")).otherwise(
            F.coalesce(F.col("ai_adoption_date"), F.lit(cutoff))
        ).alias("ai_adoption_date"),
        "experience_years", "hire_date", "is_reviewer",
    )


def classify_criticality(
    repos: DataFrame,
    rules: dict[str, str] | None = None,
    default: str = C.DEFAULT_CRITICALITY,
) -> DataFrame:
    """Stored criticality, else a lookup by service type, else a default, with its source."""
    rules = C.CRITICALITY_BY_SERVICE_TYPE if rules is None else rules
    rule = _lookup(rules, F.col("service_type")) if rules else F.lit(None).cast("string")
    stored = F.col("criticality_level")
    return repos.select(
        "repository_id",
        F.coalesce(stored, rule, F.lit(default)).alias("criticality_level"),
        F.when(stored.isNotNull(), "stored").when(rule.isNotNull(), "rule").otherwise("default").alias("source"),
    )
