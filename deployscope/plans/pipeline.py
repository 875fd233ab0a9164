"""Load, audit and pipeline jobs: star load, data tests, raw store and the daily run.

Jobs that store data write under a folder of the session's store root and
return what was stored, read back, so a result always reflects the files.
Validation runs before any write; a failed check stores nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.operators import calendar as cal
from deployscope.operators import derive as D
from deployscope.operators import dimensions as dims
from deployscope.operators.joins import left_join_skip_nulls
from deployscope.operators import quality as Q
from deployscope.operators import staging as S
from deployscope.plans import metrics as M
from deployscope.plans.reports import range_kpi_aggs, range_kpis
from deployscope.plans.star import load_wide
from deployscope.session import run_folder
from deployscope.sources import csv_io, raw_store
from deployscope.sources.published import create_database, replace_buckets, replace_partitions, replace_table
from deployscope.sources.tables import INPUT_TABLES, RAW_FEEDS, read_table, table_path


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {n: _t(spark, base_dir, n) for n in names}


# --- audits and data tests ------------------------------------------------------------------


def load_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows of every input table."""
    return Q.row_counts(_tables(spark, base_dir, INPUT_TABLES))


def key_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key and required-column violations of the deploy star's inputs."""
    return Q.key_constraint_check(*(_t(spark, base_dir, n) for n in ("deploy_facts", "repositories", "engineers")))


def quality_column_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-null, unique, accepted-value and range tests over the raw tables."""
    return Q.column_rules(_tables(spark, base_dir, ("repositories", "engineers", "pulls", "commits", "reviews", "issues", "assistant_usage")))


def quality_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan foreign keys per relationship."""
    return Q.relationships(_tables(spark, base_dir, INPUT_TABLES))


def quality_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feeds whose latest landed row is older than 26 hours at 2026-01-02 00:00."""
    return Q.freshness(_tables(spark, base_dir, RAW_FEEDS), dt.datetime(2026, 1, 2), 26.0)


def raw_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deployment-feed ingestion dates and whether they fall outside 24 months at 2026-03-15."""
    return raw_store.retention_report(_t(spark, base_dir, "deploy_feed"), dt.date(2026, 3, 15), 24)


# --- raw store ----------------------------------------------------------------------------------


def load_raw_day(spark: SparkSession, base_dir: str, store: str, day: dt.date, database: str = "raw") -> DataFrame:
    """Store every feed's rows landed on ``day`` in the tables of ``database``; return rows stored per feed (0 when none)."""
    create_database(spark, database, store)
    counts = []
    for feed in RAW_FEEDS:
        table = raw_store.load_day(_t(spark, base_dir, feed), f"{database}.{feed}", f"{store}/{feed}", day)
        counts.append(table.filter(F.col("ingest_date") == F.lit(day)).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(feed).alias("feed"), F.lit(day).alias("ingest_date"), "rows_loaded"))
    return reduce(DataFrame.unionByName, counts)


def raw_feeds_daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the rows landed on 2025-06-15 of every raw feed into the raw store."""
    return load_raw_day(spark, base_dir, run_folder(spark, "raw_feeds_daily_load"), dt.date(2025, 6, 15))


def store_monthly_snapshots(pulls: DataFrame, folder: str, table: str = "pulls_snapshot",
                            first: dt.date = C.DATA_START, last: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Replace the snapshots of the months from ``first`` to ``last``; return the table with all its months."""
    snapshots, months = raw_store.monthly_snapshots(pulls, first, last), raw_store.months_between(first, last)
    return replace_partitions(snapshots, table, folder, "snapshot_month", months, one_by_one=True)


def monthly_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly pull-request snapshots stored per month; returns pulls per month and state."""
    snapshots = store_monthly_snapshots(_t(spark, base_dir, "pulls"), f"{run_folder(spark, 'monthly_snapshot')}/pulls_snapshot")
    return snapshots.groupBy("snapshot_month", "state").agg(F.count(F.lit(1)).alias("n_pulls"))


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the repository list as one headed CSV and return the file read back as text."""
    repos = _t(spark, base_dir, "repositories")
    path = csv_io.write_csv(repos, f"{run_folder(spark, 'csv_export')}/repositories_csv", single_file=True)
    return csv_io.read_csv_as_text(spark, path, repos.columns)


# --- the deploy star ------------------------------------------------------------------------------

REPOSITORY_SCHEMA = T.StructType([
    T.StructField("repository_id", T.LongType()), T.StructField("repo_name", T.StringType()),
    T.StructField("org", T.StringType()), T.StructField("squad", T.StringType()),
    T.StructField("tech_stack", T.StringType()), T.StructField("service_type", T.StringType()),
    T.StructField("criticality_level", T.StringType()), T.StructField("ai_adoption_level", T.StringType()),
    T.StructField("ai_tool_used", T.StringType()), T.StructField("adoption_date", T.DateType()),
    T.StructField("creation_date", T.DateType()),
])
ENGINEER_SCHEMA = T.StructType([
    T.StructField("engineer_id", T.LongType()), T.StructField("full_name", T.StringType()),
    T.StructField("github_username", T.StringType()), T.StructField("seniority_level", T.StringType()),
    T.StructField("squad", T.StringType()), T.StructField("uses_ai_tools", T.BooleanType()),
    T.StructField("ai_tool_name", T.StringType()), T.StructField("ai_adoption_date", T.DateType()),
    T.StructField("experience_years", T.IntegerType()), T.StructField("hire_date", T.DateType()),
    T.StructField("is_reviewer", T.BooleanType()),
])
STAR_TABLES = ("fact_deploys", "dim_time", "dim_repository", "dim_engineer")


def star_violations(facts: DataFrame, repos: DataFrame, engineers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact key and not-null violations per scenario, and the dimensions' total violations."""
    fact_rules = Q.unique_violations(facts, "fact_deploys", "deploy_id", "scenario").unionByName(
        Q.not_null_counts(facts, "fact_deploys", ["deploy_id", "time_id", "repository_id", "engineer_id"], "scenario"),
    )
    dim_rules = reduce(DataFrame.unionByName, [
        Q.unique_violations(repos, "dim_repository", "repository_id"),
        Q.not_null_counts(repos, "dim_repository", ["repository_id", "repo_name"]),
        Q.unique_violations(engineers, "dim_engineer", "engineer_id"),
        Q.not_null_counts(engineers, "dim_engineer", ["engineer_id"]),
    ]).agg(F.sum("violations").cast("bigint").alias("violations"))
    per_scenario = fact_rules.groupBy("scenario").agg(F.sum("violations").cast("bigint").alias("violations"))
    return per_scenario, dim_rules


def load_star(spark: SparkSession, facts: DataFrame, repos: DataFrame, engineers: DataFrame, store: str, database: str = "star") -> DataFrame:
    """Validate, then store one deploy star per valid scenario in ``database``; return stored row counts of these scenarios.

    Exact duplicate fact rows are collapsed first. A scenario with any key or
    required-column violation (its own, or a dimension's) stores nothing. Each
    table is partitioned by scenario, so reloading a scenario replaces only
    that scenario's star.
    """
    collapsed = facts.dropDuplicates()
    per_scenario, dim_total = star_violations(collapsed, repos, engineers)
    dims_ok = dim_total.first()["violations"] == 0
    report = per_scenario.collect()
    valid = sorted(r["scenario"] for r in report if dims_ok and r["violations"] == 0 and r["scenario"] is not None)
    if not valid:
        return spark.createDataFrame([], "scenario string, table_name string, n_rows bigint")
    create_database(spark, database, store)
    scen = F.explode(F.array(*[F.lit(s) for s in valid])).alias("scenario")
    tables = {
        "fact_deploys": collapsed.filter(F.col("scenario").isin(*valid)),
        "dim_time": cal.calendar_dimension(spark).select("*", scen),
        "dim_repository": dims.repository_dimension(repos).select("*", scen),
        "dim_engineer": dims.engineer_dimension(engineers).select("*", scen),
    }
    stored = {name: replace_partitions(df, f"{database}.{name}", f"{store}/{name}", "scenario", valid) for name, df in tables.items()}
    return reduce(DataFrame.unionByName, [
        df.filter(F.col("scenario").isin(*valid)).groupBy("scenario").agg(F.count(F.lit(1)).alias("n_rows"))
        .select("scenario", F.lit(name).alias("table_name"), "n_rows") for name, df in stored.items()])


def star_schema_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed read, validation and full-refresh load of the star for every scenario."""
    facts = spark.read.schema(csv_io.DEPLOY_FACT_SCHEMA).parquet(table_path(base_dir, "deploy_facts"))
    repos = spark.read.schema(REPOSITORY_SCHEMA).parquet(table_path(base_dir, "repositories"))
    engineers = spark.read.schema(ENGINEER_SCHEMA).parquet(table_path(base_dir, "engineers"))
    return load_star(spark, facts, repos, engineers, f"{run_folder(spark, 'star_schema_load')}/star")


METRIC_QUERIES = (
    ("deployment_frequency", M.deployment_frequency),
    ("lead_time", M.lead_time),
    ("change_failure_rate", M.change_failure_rate),
    ("time_to_recovery", M.time_to_recovery),
    ("ai_impact", M.ai_impact),
    ("balance_score", M.balance_score),
)


def run_metric_reports(spark: SparkSession, base_dir: str, store: str, database: str = "reports") -> DataFrame:
    """Run the six metric queries over all scenarios, store each in ``database``, and count rows per scenario."""
    create_database(spark, database, store)
    counts = []
    for name, query in METRIC_QUERIES:
        stored = replace_table(query(spark, base_dir), f"{database}.{name}", f"{store}/{name}", "scenario")
        counts.append(stored.groupBy("scenario").agg(F.count(F.lit(1)).alias("_n")).withColumn("query_name", F.lit(name)))
    frame = _t(spark, base_dir, "deploy_facts").select("scenario").distinct().select(
        "scenario", F.explode(F.array(*[F.lit(n) for n, _ in METRIC_QUERIES])).alias("query_name")
    )
    j = frame.join(reduce(DataFrame.unionByName, counts), ["scenario", "query_name"], "left")
    return j.select("scenario", "query_name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_rows"))


def metrics_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run and store the six metric queries for every scenario."""
    return run_metric_reports(spark, base_dir, f"{run_folder(spark, 'metrics_report_run')}/reports")


def compute_multi_scenario_metrics(wide: DataFrame, scenarios=("a", "b", "c")) -> DataFrame:
    """Headline KPIs side by side, one column per scenario."""
    in_range = F.col("date_full").between(F.lit(C.DATA_START), F.lit(C.DATA_END))
    g = wide.groupBy("scenario").agg(*range_kpi_aggs(in_range, "r"))
    k = range_kpis("r", C.WEEKDAYS_IN_DATA)
    per = g.select("scenario", *[k[m].alias(m) for m in ("deploy_freq", "lead_time_h", "cfr_pct", "mttr_h")],
                   F.col("r_n").cast("double").alias("n_deploys"))
    long = per.unpivot(["scenario"], ["deploy_freq", "lead_time_h", "cfr_pct", "mttr_h", "n_deploys"], "metric", "value")
    wide_out = long.groupBy("metric").pivot("scenario", list(scenarios)).agg(F.first("value"))
    return wide_out.select("metric", *[F.col(s).alias(f"scenario_{s}") for s in scenarios])


def multi_scenario_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs of scenarios a, b and c in one job, one column per scenario."""
    return compute_multi_scenario_metrics(load_wide(spark, base_dir))


# --- building the fact from raw feeds --------------------------------------------------------------


def assemble_deploy_fact(staged: DataFrame, pulls_now: DataFrame, commits: DataFrame, reviews: DataFrame, usage: DataFrame) -> DataFrame:
    """One fact row per staged deploy from staged pull requests, commits and reviews (each once) and assistant usage.

    Every side is unique on its join key before joining (``pr_id`` or
    ``deploy_id``), so nothing fans out; deploys without a pull request skip
    the ``pr_id`` joins instead of meeting in one task under the null key.
    These joins come first: tables stored in buckets of ``pr_id`` then meet
    without a shuffle.
    """
    rec = D.derive_recovery_time(staged).select("deploy_id", "recovery_time_minutes")
    vol = D.derive_change_volume(commits, staged=True).select("pr_id", "lines_added", "lines_removed")
    ai = D.derive_ai_share(commits, usage, staged=True)
    rev = D.derive_review_metrics(pulls_now, reviews, staged=True).select(
        "pr_id", F.col("review_time_minutes").alias("pr_review_time_minutes"),
        F.col("num_comments").alias("num_comments_review"), "num_approvals",
        F.col("num_changes_requested").alias("num_revisions_requested"),
    )
    pr = pulls_now.select("pr_id", "pr_number", F.col("title").alias("pr_title"))
    base = staged.select(
        "deploy_id", "pr_id", X.time_key("created_at").alias("time_id"), "repository_id",
        F.col("creator_id").alias("engineer_id"), F.col("created_at").alias("timestamp_deploy"),
        F.col("status").alias("deploy_status"), (F.col("status") == "rolled_back").alias("is_rollback"),
        F.col("trigger").alias("deploy_trigger"), "environment",
    )
    sides = [D.first_commit_per_pr(commits, staged=True), vol, rev, pr, ai]
    j = left_join_skip_nulls(base, sides, "pr_id").withColumn(
        "lead_time_minutes", X.floor_minutes_between("first_commit_at", "timestamp_deploy")).join(rec, "deploy_id", "left")
    return j.select(
        "deploy_id", "time_id", "repository_id", "engineer_id", "timestamp_deploy", "deploy_status", "is_rollback",
        "deploy_trigger", "environment", "lead_time_minutes", "recovery_time_minutes", "lines_added", "lines_removed",
        "ai_generated_pct", "pr_review_time_minutes", "num_comments_review", "num_approvals",
        "num_revisions_requested", "pr_number", "pr_title",
    )


def _each_deploy_once(fact: DataFrame) -> None:
    dup = fact.groupBy("deploy_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").limit(1).collect()
    if dup:
        raise ValueError(f"deploy_id {dup[0]['deploy_id']} appears {dup[0]['_n']} times in the fact")


def write_deploy_fact(fact: DataFrame, table: str, folder: str) -> DataFrame:
    """Replace the stored fact, partitioned by month, and return it; on a repeated deploy_id fail and keep the old one.

    The check reads the stored rows, so the fact is computed once.
    """
    by_month = fact.withColumn("month", F.trunc(F.to_date("timestamp_deploy"), "month"))
    return replace_table(by_month, table, folder, "month", _each_deploy_once)


def stage_by_pull(spark: SparkSession, base_dir: str, folder: str, database: str = "staging") -> dict[str, DataFrame]:
    """Store staged deploys, pull requests, commits and reviews in buckets of ``pr_id``, each with its newest row per key.

    Feeds are parsed and deduplicated once, and whatever is counted per pull
    request or joined by it afterwards needs no shuffle.
    """
    create_database(spark, database, folder)
    staged = {
        "deploys": (S.staged_deploys(_t(spark, base_dir, "deploy_feed")), "deploy_id"),
        "pulls": (S.current_pulls(_t(spark, base_dir, "pulls"), "opened_at", "pr_number", "title"), "pr_id"),
        "commits": (S.distinct_commits(_t(spark, base_dir, "commits").drop("message")), "sha"),
        "reviews": (S.distinct_reviews(_t(spark, base_dir, "reviews").drop("body")), "review_id"),
    }
    return {name: replace_buckets(df, f"{database}.{name}", f"{folder}/{name}", "pr_id", spread=row_key) for name, (df, row_key) in staged.items()}


def build_deploy_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assemble the deploy fact from staged raw feeds and store it by month."""
    root = run_folder(spark, "build_deploy_fact")
    st = stage_by_pull(spark, base_dir, f"{root}/staging")
    fact = assemble_deploy_fact(st["deploys"], st["pulls"], st["commits"], st["reviews"], _t(spark, base_dir, "assistant_usage"))
    return write_deploy_fact(fact, "fact_deploys", f"{root}/fact_deploys").drop("month")


def daily_elt(spark: SparkSession, base_dir: str, store: str, database: str = "delivery") -> DataFrame:
    """Raw feeds to a tested deploy star: stage, test, derive, store; returns an audit.

    Staged tables are written first and read back, which both persists the
    staging layer and cuts the lineage the derivations build on. Duplicate
    roster keys fail the run before the fact is written. Every table of
    ``database`` is replaced by the next day's run.
    """
    feed, sprints = _t(spark, base_dir, "deploy_feed"), _t(spark, base_dir, "sprints")

    def publish(layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {name: replace_table(df, f"{database}.{layer}_{name}", f"{store}/{layer}/{name}") for name, df in tables.items()}

    create_database(spark, database, store)
    st = publish("staging", {
        "deploys": S.staged_deploys(feed),
        "pulls": S.current_pulls(_t(spark, base_dir, "pulls")),
        "issues": S.current_issues(_t(spark, base_dir, "issues")),
        "commits": S.distinct_commits(_t(spark, base_dir, "commits")),
        "reviews": S.distinct_reviews(_t(spark, base_dir, "reviews")),
        "assistant_usage": S.latest_usage(_t(spark, base_dir, "assistant_usage")),
    })
    checked = S.reject_reasons(S.parse_deploy_feed(feed))
    rejected = publish("quarantine", {"deploys": checked.filter(~F.col("is_valid")).select(*S.STAGED_COLUMNS, "reasons")})

    tests = quality_column_rules(spark, base_dir).filter(F.col("rule") == "unique").filter("violations > 0").collect()
    if tests:
        raise ValueError(f"roster keys are not unique: {[(r['table_name'], r['violations']) for r in tests]}")
    fact = assemble_deploy_fact(st["deploys"], st["pulls"], st["commits"], st["reviews"], st["assistant_usage"])
    star = {"fact_deploys": write_deploy_fact(fact, f"{database}.star_fact_deploys", f"{store}/star/fact_deploys")} | publish("star", {
        "dim_repository": dims.repository_dimension(_t(spark, base_dir, "repositories")),
        "dim_engineer": dims.engineer_dimension(_t(spark, base_dir, "engineers")),
        "dim_time": cal.calendar_spanning(calendar_dates(st["deploys"], sprints), "day"),
        "board_sprints": cal.sprint_days(sprints),
    })
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows")
        for layer, tables in (("staging", st), ("quarantine", rejected), ("star", star)) for name, df in tables.items()
    ])


def calendar_dates(deploys: DataFrame, sprints: DataFrame) -> DataFrame:
    """Dates that the calendar must reach: the data's usual span, every deploy and every sprint."""
    ends = F.explode(F.array("start_date", "end_date")).alias("day")
    usual = deploys.sparkSession.range(1).select(F.explode(F.array(F.lit(C.DATA_START), F.lit(C.DATA_END))).alias("day"))
    return deploys.select(F.to_date("created_at").alias("day")).union(sprints.select(ends)).union(usual)


def daily_elt_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One daily run from the seven raw feeds to a tested, stored deploy star."""
    return daily_elt(spark, base_dir, run_folder(spark, "daily_elt_run"))
