"""Dashboard figures for any period, answered from stored daily summaries.

Distinct engineers and percentiles of lead times do not add up over days, but
sketches of them can be merged: each day keeps a HyperLogLog sketch of its
engineers and a KLL sketch of its lead times, a few kilobytes at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.plans.star import production_deploys
from deployscope.session import run_folder
from deployscope.sources.tables import read_tables

PERIOD_DAYS = (7, 30, 90, 180, 365)
#: Counts of engineers are exact for small groups and within 1% for two thirds of large ones.
HLL_LOG2_SIZE = 14
#: Ranks of percentiles are off by less than 0.5%, with 99% confidence.
KLL_SIZE = 800


def daily_summaries(facts: DataFrame, repos: DataFrame) -> DataFrame:
    """One row per scenario, squad and day of production deploys: counts and two sketches."""
    columns = ["deploy_id", "scenario", "time_id", "repository_id", "engineer_id", "environment", "is_rollback", "deploy_status", "lead_time_minutes"]
    deploys = production_deploys(facts.select(*columns)).join(repos.select("repository_id", "squad"), "repository_id")
    return deploys.groupBy("scenario", "squad", F.to_date(F.col("time_id").cast("string"), "yyyyMMdd").alias("day")).agg(
        F.count("*").alias("n_deploys"), F.count_if(X.is_failure()).alias("n_failures"),
        F.hll_sketch_agg("engineer_id", HLL_LOG2_SIZE).alias("engineers"),
        F.kll_sketch_agg_bigint(F.col("lead_time_minutes").cast("bigint"), KLL_SIZE).alias("lead_times"))


def month_end_periods(first: dt.date = C.DATA_START, last: dt.date = C.DATA_END, days: tuple[int, ...] = PERIOD_DAYS) -> list[tuple[dt.date, int]]:
    """End and length of the periods that end with each month from ``first`` to ``last``."""
    starts = [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month, last.year * 12 + last.month + 1)]
    return [(start - dt.timedelta(days=1), n) for start in starts for n in days]


def figures_of_periods(summaries: DataFrame, periods: list[tuple[dt.date, int]]) -> DataFrame:
    """Figures of each (end date, days) that has deploys, from the summaries of its days alone.

    A day's summary goes to the periods that contain it; the fact is not read.
    """
    spans = F.array(*(F.struct(F.lit(end).alias("end_date"), F.lit(n).alias("days")) for end, n in periods))
    inside = F.filter(spans, lambda p: (F.col("day") <= p["end_date"]) & (F.datediff(p["end_date"], F.col("day")) < p["days"]))
    merged = summaries.select("*", F.inline(inside)).groupBy("scenario", "squad", "end_date", "days").agg(
        F.sum("n_deploys").alias("n_deploys"), F.sum("n_failures").alias("n_failures"),
        F.hll_sketch_estimate(F.hll_union_agg("engineers")).alias("approx_engineers"),
        F.kll_merge_agg_bigint("lead_times", KLL_SIZE).alias("lead_times"))

    def at(share: float) -> Column:
        known = F.kll_sketch_get_n_bigint("lead_times") > 0
        return F.when(known, F.kll_sketch_get_quantile_bigint("lead_times", F.lit(share))).cast("double")

    return merged.select("scenario", "squad", "end_date", "days", "n_deploys", "n_failures", "approx_engineers",
                         at(0.5).alias("approx_median_min"), at(0.95).alias("approx_p95_min"))


def any_period_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the daily summaries, then answer five periods up to every month end from them."""
    store = f"{run_folder(spark, 'any_period_figures')}/daily"
    daily_summaries(*read_tables(spark, base_dir, "deploy_facts", "repositories")).write.mode("errorifexists").parquet(store)
    return figures_of_periods(spark.read.parquet(store), month_end_periods())
