"""The raw store: feeds filed by landing date, their retention, and monthly snapshots of pull requests."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.operators.latest import latest_per_key
from deployscope.session import run_folder
from deployscope.sources.published import replace_partitions


def landed_on(feed: DataFrame, day: dt.date) -> DataFrame:
    """Rows whose ``_ingested_at`` falls on ``day``, repeats included, with ``ingest_date``."""
    return feed.filter(F.to_date("_ingested_at") == F.lit(day)).withColumn("ingest_date", F.lit(day))


def load_day(feed: DataFrame, table: str, folder: str, day: dt.date) -> DataFrame:
    """Replace one feed's partition for ``day`` by the rows landed on it; return the whole table.

    The partition is replaced even if no row landed, and no other day is touched.
    """
    return replace_partitions(landed_on(feed, day), table, folder, "ingest_date", [day])


def retention_report(feed: DataFrame, as_of: dt.date, months: int = 24) -> DataFrame:
    """Rows per ingestion date and whether the date falls outside the retention window.

    Reports only; deleting expired partitions is left to the caller.
    """
    limit = F.add_months(F.lit(as_of), -months)
    return feed.groupBy(F.to_date("_ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("expired", F.col("ingest_date") < limit)


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of all months from that of ``first`` to that of ``last``."""
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def monthly_snapshots(pulls: DataFrame, first: dt.date = C.DATA_START, last: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """The pull-request table as it stood at each month end, one row per (month, pr_id).

    A snapshot for month ``m`` holds, per pull request, the latest row landed
    before month ``m + 1``. Rather than rescanning the feed for every month,
    each pull request is first reduced to its latest row per landing month;
    each such row then stands for every month from its landing month up to
    the month before that pull request's next landing month. These rows are
    stored once, and each month is a filter of them, so the many copies of a
    row that later months repeat are never shuffled.
    """
    landed = pulls.withColumn(
        "_month", F.greatest(F.trunc(F.to_date("_ingested_at"), "month"), F.lit(first))
    ).filter(F.col("_month") <= F.lit(last))
    order = [F.col("_ingested_at"), F.col("merged_at").isNotNull(), F.col("closed_at").isNotNull()]
    per_month = latest_per_key(landed, ["pr_id", "_month"], order)
    w = Window.partitionBy("pr_id").orderBy("_month")
    until = F.coalesce(F.add_months(F.lead("_month").over(w), -1), F.lit(last))
    spans = per_month.withColumn("_until", until)
    path = run_folder(pulls.sparkSession, "pull_states")
    spans.write.parquet(path)
    states = pulls.sparkSession.read.schema(spans.schema).parquet(path)
    return reduce(DataFrame.unionAll, (
        states.where(F.lit(month).between(F.col("_month"), F.col("_until"))).select(F.lit(month).alias("snapshot_month"), *pulls.columns)
        for month in months_between(first, last)))
