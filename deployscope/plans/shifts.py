"""Dates at which a squad's delivery figures lastingly shifted.

A weekly series is cut into stretches so that the squared distances from the
stretches' means, plus a price per cut, are smallest. Prefix sums give the cost
of any stretch at once. Spark builds the weekly values of all series; a series
has one value a week, so a task solves each on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deployscope.functions import expressions as X
from deployscope.plans.star import production_deploys
from deployscope.sources.tables import read_tables

SHORTEST = 4
PRICE = 3.0
SERIES = ["scenario", "squad", "metric"]


def weekly_figures(facts: DataFrame, repos: DataFrame) -> DataFrame:
    """Mean lead and review time and failure rate per scenario, squad and week, one row per value there is."""
    columns = ["deploy_id", "scenario", "time_id", "repository_id", "environment", "is_rollback", "deploy_status", "lead_time_minutes", "pr_review_time_minutes"]
    week = F.trunc(F.to_date(F.col("time_id").cast("string"), "yyyyMMdd"), "week")
    figures = {"lead_time_h": X.hours(F.avg("lead_time_minutes")), "review_time_h": X.hours(F.avg("pr_review_time_minutes")),
               "cfr_pct": X.pct(F.count_if(X.is_failure()), F.count("*"))}
    weeks = production_deploys(facts.select(*columns)).join(repos.select("repository_id", "squad"), "repository_id").groupBy(
        "scenario", "squad", week.alias("week")).agg(*(figure.alias(name) for name, figure in figures.items()))
    return weeks.unpivot(["scenario", "squad", "week"], list(figures), "metric", "value").where("value IS NOT NULL")


def cuts(values: np.ndarray, shortest: int = SHORTEST, price: float = PRICE) -> list[int]:
    """Where the later stretches begin in the cheapest division; of equally cheap ones, that with the fewest cuts."""
    n = len(values)
    if n < 2 * shortest:
        return []
    fee = price * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    same = 1e-9 * max(squares[-1], 1e-300)  # differences of rounding only
    best: list[tuple[float, int, int]] = [(-fee, -1, 0)] + [(np.inf, 0, 0)] * n  # cost, cuts and last start for each prefix
    for end in range(shortest, n + 1):
        for start in [0, *range(shortest, end - shortest + 1)]:
            if not np.isfinite(best[start][0]):
                continue
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, count = best[start][0] + max(spread, 0.0) + fee, best[start][1] + 1
            if cost < best[end][0] - same or (cost <= best[end][0] + same and count < best[end][1]):
                best[end] = (cost, count, start)
    found, at = [], n
    while best[at][2]:
        at = best[at][2]
        found.append(at)
    return found[::-1]


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("week", ignore_index=True)
    values = series["value"].to_numpy()
    begins = cuts(values)
    means = [part.mean() for part in np.split(values, begins)]
    rows = series.loc[begins, [*SERIES, "week"]].rename(columns={"week": "shift_week"})
    return rows.assign(value_before=means[:-1], value_after=means[1:])


def compute_shift_dates(weekly: DataFrame) -> DataFrame:
    """One row per shift with the means of the stretches before and after it."""
    return weekly.groupBy(*SERIES).applyInPandas(
        _shifts, "scenario string, squad string, metric string, shift_week date, value_before double, value_after double")


def figure_shift_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each squad's lead time, review time and failure rate shifted."""
    return compute_shift_dates(weekly_figures(*read_tables(spark, base_dir, "deploy_facts", "repositories")))
