"""Reports that are stored for their readers: board, audiences, dashboard and month close."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope.functions import expressions as X
from deployscope.operators import quantiles
from deployscope.operators import staging as S
from deployscope.operators.joins import null_safe_join
from deployscope.operators.latest import latest_per_key
from deployscope.plans.star import load_wide, production_deploys
from deployscope.session import run_folder
from deployscope.sources import csv_io
from deployscope.sources.published import TEXT_KEY, replace_table, text_part
from deployscope.sources.tables import read_tables


# --- board report -----------------------------------------------------------------------------


def compute_board_report(facts: DataFrame, repos: DataFrame) -> DataFrame:
    """Monthly DORA figures of the organisation and each squad, with tier and change.

    Deploys are summed per squad and month once; the organisation adds up those
    sums. Changes compare with the same unit exactly one and twelve months
    earlier, so a month without deploys leaves them null.
    """
    fail = X.is_failure()
    sums = {
        "n": F.count(F.lit(1)), "n_success": F.count_if(F.col("deploy_status") == "success"), "n_failures": F.count_if(fail),
        "lead": F.sum("lead_time_minutes"), "n_lead": F.count("lead_time_minutes"),
        "recovery": F.sum(F.when(fail, F.col("recovery_time_minutes"))),
        "n_recovery": F.count(F.when(fail, F.col("recovery_time_minutes"))),
    }
    month = X.month_of_key("time_id").alias("month")
    squads = (production_deploys(facts).join(repos.select("repository_id", "squad"), "repository_id")
              .groupBy("scenario", month, "squad").agg(*[v.alias(k) for k, v in sums.items()]))
    units = squads.groupingSets([["scenario", "month"], ["scenario", "month", "squad"]], "scenario", "month", "squad").agg(
        F.when(F.grouping("squad") == 1, "organisation").otherwise("squad").alias("level"), *[F.sum(k).alias(k) for k in sums])
    metrics = [
        ("deploy_freq", X.ratio("n_success", X.business_days("month", F.last_day("month"))), "frequency"),
        ("lead_time_h", X.hours(X.ratio("lead", "n_lead")), "hours"),
        ("cfr", X.ratio("n_failures", "n"), "fraction"),
        ("mttr_h", X.hours(X.ratio("recovery", "n_recovery")), "hours"),
    ]
    figures = units.select("scenario", "month", "level", "squad", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value"), F.when(value.isNotNull(), X.dora_tier(value, kind)).alias("tier"))
        for name, value, kind in metrics])))
    months = Window.partitionBy("scenario", "level", "squad", "metric").orderBy(F.year("month") * 12 + F.month("month"))

    def change(back: int):
        return X.pct_change("value", F.max("value").over(months.rangeBetween(-back, -back)))

    return figures.withColumns({"mom_pct": change(1), "yoy_pct": change(12)})


def board_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly board report, exported as one CSV file for each month."""
    report = compute_board_report(*read_tables(spark, base_dir, "deploy_facts", "repositories"))
    path = f"{run_folder(spark, 'board_report')}/report_csv"
    return csv_io.write_csv_per_value(report, path, "month")


# --- audiences --------------------------------------------------------------------------------

_TOTALS = ("n_deploys", "n_failures", "avg_lead_time_h", "avg_review_time_h")
AUDIENCE_COLUMNS = {
    "executive": ("scenario", "squad", *_TOTALS),
    "manager": ("scenario", "squad", "repository_id", "repo_name", *_TOTALS),
    "lead": ("scenario", "squad", "repository_id", "repo_name", "deploy_id", "pr_number", "pr_title", "github_username",
             "ai_generated_pct", "deploy_status", *_TOTALS),
}


def compute_audiences(wide: DataFrame) -> dict[str, DataFrame]:
    """Rows of each audience: squad totals, repository figures, single deploys.

    Only the leads' rows hold anything about a person.
    """
    fail = F.col("is_failure")

    def totals(*keys: str) -> DataFrame:
        return wide.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_deploys"), F.count_if(fail).alias("n_failures"),
            X.hours(F.avg("lead_time_minutes")).alias("avg_lead_time_h"),
            X.hours(F.avg("pr_review_time_minutes")).alias("avg_review_time_h"))

    single = wide.withColumns({
        "n_deploys": F.lit(1).cast("bigint"), "n_failures": fail.cast("bigint"),
        "avg_lead_time_h": X.hours("lead_time_minutes"), "avg_review_time_h": X.hours("pr_review_time_minutes")})
    rows = {"executive": totals("scenario", "squad"), "manager": totals("scenario", "squad", "repository_id", "repo_name"), "lead": single}
    return {name: rows[name].select(*columns) for name, columns in AUDIENCE_COLUMNS.items()}


def publish_audiences(wide: DataFrame, store: str) -> dict[str, DataFrame]:
    """Write each audience's rows to a folder of its own, one subfolder per squad; return them read back.

    Access can then be granted per folder: a manager needs that of one squad
    only. The joined deploys are stored once for all three.
    """
    spark, columns = wide.sparkSession, {c for names in AUDIENCE_COLUMNS.values() for c in names} & set(wide.columns)
    wide.select(*sorted(columns | {"is_failure", "lead_time_minutes", "pr_review_time_minutes"})).write.mode("errorifexists").parquet(f"{store}/deploys")
    published = {}
    for name, rows in compute_audiences(spark.read.parquet(f"{store}/deploys")).items():
        by_squad = rows.withColumn(TEXT_KEY, text_part("squad"))
        by_squad.hint("rebalance", F.col(TEXT_KEY)).write.mode("errorifexists").partitionBy(TEXT_KEY).parquet(f"{store}/{name}")
        published[name] = spark.read.schema(by_squad.schema).parquet(f"{store}/{name}").drop(TEXT_KEY)
    return published


def audience_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish delivery data for executives, squad managers and tech leads; return all three."""
    published = publish_audiences(load_wide(spark, base_dir), run_folder(spark, "audience_publish"))
    rows = [df.withColumn("audience", F.lit(name)) for name, df in published.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return together.select("audience", *AUDIENCE_COLUMNS["lead"])


# --- dashboard table --------------------------------------------------------------------------

CHOICES = {"month": "all_months", "squad": "all_squads", "ai_adoption_level": "all_levels"}


def compute_dashboard_table(facts: DataFrame, repos: DataFrame) -> DataFrame:
    """Delivery figures for every choice of month, squad and adoption level, totals included.

    Subtotals are built from deploys already counted per lead time, and from
    the distinct engineers of each cell, so the eightfold expansion never
    touches single deploys.
    """
    fail = X.is_failure()
    cell = ["scenario", *CHOICES]
    deploys = (production_deploys(facts).withColumn("month", X.month_of_key("time_id"))
               .join(repos.select("repository_id", "squad", "ai_adoption_level"), "repository_id"))
    sets = [["scenario", *(c for c, keep in zip(CHOICES, kept) if keep)] for kept in product((True, False), repeat=len(CHOICES))]
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in CHOICES.items()]
    counted = quantiles.count_values(
        deploys, cell, "lead_time_minutes", F.count_if(F.col("deploy_status") == "success").alias("n_success"),
        F.count_if(fail).alias("n_failures"), F.sum(F.when(fail, F.col("recovery_time_minutes"))).alias("recovery"),
        F.count(F.when(fail, F.col("recovery_time_minutes"))).alias("n_recovery"))
    figures = counted.groupingSets(sets, *cell).agg(
        *flags, F.sum("n_rows").alias("n_deploys"), F.sum("n_success").alias("n_success"), F.sum("n_failures").alias("n_failures"),
        X.hours(quantiles.mean("lead_time_minutes")).alias("avg_lead_time_h"),
        X.hours(quantiles.percentile("lead_time_minutes", 0.5)).alias("median_lead_time_h"),
        X.hours(X.ratio(F.sum("recovery"), F.sum("n_recovery"))).alias("avg_recovery_h"))
    people = deploys.select(*cell, "engineer_id").distinct().groupingSets(sets, *cell).agg(
        *flags, F.count_distinct("engineer_id").alias("n_engineers"))
    return null_safe_join(figures, people, [*cell, *CHOICES.values()]).select(
        "scenario", *CHOICES.values(), *CHOICES, "n_deploys", "n_success", "n_failures", "n_engineers",
        "avg_lead_time_h", "median_lead_time_h", "avg_recovery_h")


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the table ``dashboard`` by newly computed figures and return it."""
    figures = compute_dashboard_table(*read_tables(spark, base_dir, "deploy_facts", "repositories"))
    return replace_table(figures, "dashboard", run_folder(spark, "dashboard_refresh"))


# --- month close ------------------------------------------------------------------------------


def compute_month_close_restatement(feed: DataFrame) -> DataFrame:
    """Each month's production deploys and failures as known at its end and as known now.

    Only a deploy's last document of each landing month can be its state at a
    month's end; it stays so until the month in which the next one landed.
    """
    parsed = S.parse_deploy_feed(feed)
    valid = parsed.filter(S.is_stageable(parsed)).select(
        "deploy_id", "event_id", "_ingested_at", "environment", "status", X.month_start(F.to_date("created_at")).alias("month"),
        X.month_start(F.to_date("_ingested_at")).alias("landed"))
    states = latest_per_key(valid, ["deploy_id", "landed"], [F.col("_ingested_at"), F.col("event_id")])
    until = F.lead("landed").over(Window.partitionBy("deploy_id").orderBy("landed"))
    known = states.withColumn("until", until).filter(F.col("environment") == "production").select(
        "deploy_id", "month", F.coalesce("status", F.lit("")).alias("status"), F.col("until").isNull().alias("now"),
        ((F.col("landed") <= F.col("month")) & F.coalesce(F.col("month") < F.col("until"), F.lit(True))).alias("at_close"))
    # A deploy has at most one state now and one at a month's close, so max() picks it.
    per_deploy = known.filter("now OR at_close").groupBy("month", "deploy_id").agg(
        F.max(F.when(F.col("at_close"), F.col("status"))).alias("closed"), F.max(F.when(F.col("now"), F.col("status"))).alias("current"))
    months = per_deploy.groupBy("month").agg(
        F.count("closed").alias("deploys_at_close"), F.count("current").alias("deploys_now"),
        F.count_if(F.col("closed").isin("failure", "rolled_back")).alias("failures_at_close"),
        F.count_if(F.col("current").isin("failure", "rolled_back")).alias("failures_now"),
        F.count_if(~F.col("closed").eqNullSafe(F.col("current"))).alias("n_changed"))
    return months.select(
        "month", "deploys_at_close", "deploys_now", "failures_at_close", "failures_now",
        X.pct("failures_at_close", "deploys_at_close").alias("cfr_at_close_pct"), X.pct("failures_now", "deploys_now").alias("cfr_now_pct"),
        "n_changed")


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late and corrected deployment documents changed each closed month."""
    return compute_month_close_restatement(*read_tables(spark, base_dir, "deploy_feed"))
