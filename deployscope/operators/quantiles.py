"""Exact percentiles and means from counts per distinct value.

Durations are whole minutes, so a group has far fewer distinct values than
rows. Counting rows per group and value first (with a map-side partial step)
keeps what one task holds in proportion to the distinct minutes, however many
rows the group has; Spark's ``percentile`` then weighs each value by its count.

    counts = count_values(rows, ["squad"], "minutes")
    counts.groupBy("squad").agg(percentile("minutes", 0.5), mean("minutes"), F.sum("n_rows"))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_values(rows: DataFrame, keys: Sequence[str], value: str, *aggs: Column) -> DataFrame:
    """Rows per ``keys`` and ``value`` as ``n_rows``, nulls included, beside further ``aggs`` that can be added up."""
    return rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n_rows"), *aggs)


def percentile(value: str, at: float | Sequence[float]) -> Column:
    """Interpolated percentile, or an array of them, of counted values; nulls are ignored."""
    return F.percentile(value, at, F.col("n_rows"))


def mean(value: str) -> Column:
    """Mean of counted values; nulls are ignored."""
    total = F.sum(F.col(value) * F.col("n_rows")).cast("double")
    return F.try_divide(total, F.sum(F.when(F.col(value).isNotNull(), F.col("n_rows"))))
