"""Calendar dimension and sprint assignment, generated with ``sequence``/``explode``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.operators.latest import latest_per_key


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Calendar columns for a frame of dates in ``date_full``, keyed by the integer ``yyyymmdd``.

    ``year`` is the calendar year while ``week_number`` is the ISO week, and the
    sprint is the two-week calendar sprint restarting each January.
    """
    d = F.col("date_full")
    sprint = X.calendar_sprint(d)
    return days.select(
        X.time_key(d).alias("time_id"), d,
        X.weekday_number(d).cast("int").alias("day_of_week"), X.day_name(d).alias("day_name"),
        F.weekofyear(d).alias("week_number"), F.month(d).alias("month_number"),
        X.month_name(d).alias("month_name"), F.quarter(d).alias("quarter"), F.year(d).alias("year"),
        X.is_weekday(d).alias("is_business_day"), sprint.alias("sprint_number"),
        F.format_string("Sprint %d - %d", sprint, F.year(d)).alias("sprint_name"),
    )


def calendar_dimension(spark: SparkSession, start: dt.date = C.DATA_START, end: dt.date = C.DATA_END) -> DataFrame:
    """One row per day in ``[start, end]`` with the calendar columns."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_full"))
    return calendar_attributes(days)


def calendar_spanning(dates: DataFrame, column: str) -> DataFrame:
    """The calendar from the first to the last date in ``column`` of ``dates``, gaps included.

    The span is found by a global min/max aggregate and expanded with
    ``sequence`` on the executors; nothing goes through the driver, and the
    calendar grows with the days covered, not with the rows.
    """
    day = F.to_date(F.col(column))
    span = dates.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi")).filter(F.col("_lo").isNotNull())
    return calendar_attributes(span.select(F.explode(F.sequence("_lo", "_hi")).alias("date_full")))


def sprint_days(sprints: DataFrame) -> DataFrame:
    """Every date that a board's sprints cover, with its sprint; the latest start wins overlaps.

    A range join written as ``explode(sequence(start, end))``: each sprint
    expands to its own days, so the work grows with the sprints.
    """
    covered = sprints.filter(F.col("start_date") <= F.col("end_date")).select(
        "board", F.explode(F.sequence("start_date", "end_date")).alias("date_full"),
        "start_date", "sprint_id", "sprint_number", "sprint_name",
    )
    winner = latest_per_key(covered, ["board", "date_full"], [F.col("start_date"), F.col("sprint_id")])
    return winner.select("board", "date_full", "sprint_id", "sprint_number", "sprint_name")


def assign_sprints(sprints: DataFrame, start: dt.date = C.DATA_START, end: dt.date = C.DATA_END) -> DataFrame:
    """Each board's sprint on every date in ``[start, end]``, null on dates without one."""
    frame = sprints.select("board").distinct().select(
        "board", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_full")
    )
    return frame.join(sprint_days(sprints), ["board", "date_full"], "left").select(
        "board", "date_full", "sprint_id", "sprint_number", "sprint_name"
    )


def sprint_business_days(sprints: DataFrame) -> DataFrame:
    """Weekdays in each sprint's inclusive range, at least one."""
    return sprints.select("sprint_id", "start_date", "end_date", X.business_days("start_date", "end_date").alias("business_days"))
