"""Reading the input tables: one Parquet file (or folder) per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The project's own input tables: raw feeds, rosters and the exported deploy fact.
RAW_FEEDS = ("pulls", "commits", "reviews", "deploy_feed", "issues", "assistant_usage")
ROSTERS = ("repositories", "engineers", "sprints")
INPUT_TABLES = (
    "repositories", "engineers", "pulls", "commits", "reviews",
    "deploy_feed", "issues", "sprints", "assistant_usage", "deploy_facts",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def register_views(spark: SparkSession, base_dir: str, names: tuple[str, ...] = INPUT_TABLES) -> list[str]:
    """Register each input table as a temporary view of the same name, for ``spark.sql``.

    The views are plain scans, so SQL over them gets the same pruning and
    pushdown as the DataFrame jobs. Returns the registered names.
    """
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return list(names)
