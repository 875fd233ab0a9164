"""Data tests: keys, required columns, accepted values, ranges, relationships, freshness.

All row rules of a table are counted in one aggregate; a uniqueness rule needs
one of its own. Results are small (one row per rule) and safe to collect for a
pass/fail decision.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deployscope.functions import expressions as X


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_counts(df: DataFrame, table: str, columns: Sequence[str], *group: str) -> DataFrame:
    """Rows whose column is null, per column (and per ``group`` keys)."""
    counts = df.groupBy(*group).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations")) for c in columns])
    return counts.select(*group, F.lit(table).alias("table_name"), F.inline(stacked), F.lit("not_null").alias("rule"))


def unique_violations(df: DataFrame, table: str, column: str, *group: str) -> DataFrame:
    """Distinct non-null values that occur on more than one row.

    Counted with a map-side partial aggregate per key, so a hot key costs one
    row per mapper, not one row per occurrence. Without ``group`` the outer
    aggregate is global and yields one row even for an empty table.
    """
    per_key = df.filter(F.col(column).isNotNull()).groupBy(*group, column).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_key.groupBy(*group).agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("violations"))
    return dup.select(*group, F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations",
                      F.lit("unique").alias("rule"))


def accepted(column: str, values: Sequence[str]) -> tuple[str, str, Column]:
    """Rule: a value that is not null is one of ``values``."""
    return column, "accepted", F.col(column).isNotNull() & ~F.col(column).isin(*values)


def in_range(column: str, ok: Column) -> tuple[str, str, Column]:
    """Rule: ``ok`` holds; a null comparison passes."""
    return column, "range", ~F.coalesce(ok, F.lit(True))


def not_null(column: str) -> tuple[str, str, Column]:
    """Rule: the column has a value."""
    return column, "not_null", F.col(column).isNull()


def row_rules(df: DataFrame, table: str, *rules: tuple[str, str, Column]) -> DataFrame:
    """Rows that break each rule, all counted in one aggregate over the table."""
    counts = df.agg(*[F.count_if(broken).alias(f"r{i}") for i, (_, _, broken) in enumerate(rules)])
    stacked = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                        F.col(f"r{i}").alias("violations")) for i, (column, rule, _) in enumerate(rules)]
    return counts.select(F.inline(F.array(*stacked)))


RULE_COLUMNS = ("table_name", "column_name", "rule", "violations")


def key_constraint_check(facts: DataFrame, repos: DataFrame, engineers: DataFrame) -> DataFrame:
    """Primary-key and required-column violations of the star, one row per rule."""
    rules = [
        unique_violations(facts, "deploy_facts", "deploy_id"),
        row_rules(facts, "deploy_facts", *map(not_null, ("deploy_id", "time_id", "repository_id", "engineer_id"))),
        unique_violations(repos, "repositories", "repository_id"),
        row_rules(repos, "repositories", *map(not_null, ("repository_id", "repo_name"))),
        unique_violations(engineers, "engineers", "engineer_id"),
        row_rules(engineers, "engineers", not_null("engineer_id")),
    ]
    out = _union([r.select(*RULE_COLUMNS) for r in rules])
    return out.withColumn("passed", F.col("violations") == 0)


def column_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, unique, accepted-value and range tests over the raw tables."""
    t = tables
    rules = [
        row_rules(t["pulls"], "pulls", not_null("author_id"), accepted("state", ["open", "closed", "merged"])),
        row_rules(t["commits"], "commits", not_null("author_id"), in_range("lines_added", F.col("lines_added") >= 0)),
        row_rules(t["reviews"], "reviews", not_null("submitted_at"),
                  accepted("state", ["APPROVED", "CHANGES_REQUESTED", "COMMENTED", "DISMISSED"])),
        row_rules(t["issues"], "issues", not_null("assignee_id"), accepted("priority", ["Highest", "High", "Medium", "Low", "Lowest"])),
        row_rules(t["assistant_usage"], "assistant_usage", in_range("lines_accepted", F.col("lines_accepted") <= F.col("lines_suggested"))),
        unique_violations(t["repositories"], "repositories", "repository_id"),
        unique_violations(t["engineers"], "engineers", "engineer_id"),
    ]
    return _union([r.select(*RULE_COLUMNS) for r in rules])


RELATIONSHIPS = (
    ("pulls", "repository_id", "repositories", "repository_id"),
    ("commits", "repository_id", "repositories", "repository_id"),
    ("deploy_facts", "repository_id", "repositories", "repository_id"),
    ("pulls", "author_id", "engineers", "engineer_id"),
    ("commits", "author_id", "engineers", "engineer_id"),
    ("reviews", "reviewer_id", "engineers", "engineer_id"),
    ("issues", "assignee_id", "engineers", "engineer_id"),
    ("assistant_usage", "engineer_id", "engineers", "engineer_id"),
    ("deploy_facts", "engineer_id", "engineers", "engineer_id"),
    ("commits", "pr_id", "pulls", "pr_id"),
    ("reviews", "pr_id", "pulls", "pr_id"),
    ("issues", "sprint_id", "sprints", "sprint_id"),
)


def relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan foreign keys per relationship: child rows and distinct keys whose non-null key has no parent row.

    One pass over each child counts the rows of every key of all its foreign
    keys, and one pass over each parent lists its keys. They meet as one row
    per key, however skewed the children are.
    """
    names = [(f"{c}.{cc}", f"{p}.{pc}") for c, cc, p, pc in RELATIONSHIPS]

    def keys(table: str, pairs: list[tuple[str, int, str]]) -> DataFrame:
        found = F.array(*(F.struct(F.lit(side).alias("side"), F.lit(i).alias("i"), F.col(column).cast("bigint").alias("k")) for column, i, side in pairs))
        return tables[table].select(F.inline(found)).filter(F.col("k").isNotNull()).groupBy("side", "i", "k").agg(F.count(F.lit(1)).alias("n"))

    asked: dict[str, list] = {}
    for i, (child, child_column, parent, parent_column) in enumerate(RELATIONSHIPS):
        asked.setdefault(child, []).append((child_column, i, "child"))
        asked.setdefault(parent, []).append((parent_column, i, "parent"))
    met = _union([keys(table, pairs) for table, pairs in asked.items()]).groupBy("i", "k").agg(
        F.sum(F.when(F.col("side") == "child", F.col("n"))).alias("rows"), F.count_if(F.col("side") == "parent").alias("parents"))
    missing = F.col("rows").isNotNull() & (F.col("parents") == 0)
    counts = met.groupBy("i").agg(F.coalesce(F.sum(F.when(missing, F.col("rows"))), F.lit(0)).alias("orphan_rows"), F.count_if(missing).alias("orphan_keys"))
    frame = tables[RELATIONSHIPS[0][0]].sparkSession.createDataFrame([(i, *n) for i, n in enumerate(names)], "i int, child string, parent string")
    return frame.join(counts, "i", "left").select(
        "child", "parent", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orphan_rows", "orphan_keys")))


def freshness(feeds: dict[str, DataFrame], as_of: dt.datetime, max_age_hours: float) -> DataFrame:
    """Latest landing time of each feed, its age at ``as_of`` and whether it is stale."""
    rows = [df.agg(F.max("_ingested_at").alias("last_ingested_at")).select(F.lit(name).alias("feed"), "last_ingested_at")
            for name, df in feeds.items()]
    last = _union(rows)
    age = F.timestamp_diff("MICROSECOND", F.col("last_ingested_at"), X.ntz(as_of)) / F.lit(3.6e9)
    return last.select(
        "feed", "last_ingested_at", age.alias("age_hours"),
        F.coalesce(age > F.lit(max_age_hours), F.lit(True)).alias("stale"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per table, repeats and nulls included."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
                   for name, df in tables.items()])
