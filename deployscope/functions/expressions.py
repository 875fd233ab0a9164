"""Column expressions shared by every report: predicates, bands, tiers, dates.

All of these are plain Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from deployscope import config as C


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# --- populations and failure predicates -------------------------------------------------


def is_production(env: Column | str = "environment") -> Column:
    """Production means the stored text is exactly ``production``.

    A plain equality, so a filter on it reaches the Parquet scan as a pushed
    predicate; a null environment is not production (the row is filtered out).
    """
    return col(env) == F.lit("production")


def rollback_flag(rollback: Column | str = "is_rollback") -> Column:
    return F.coalesce(col(rollback), F.lit(False))


def is_failure(rollback: Column | str = "is_rollback", status: Column | str = "deploy_status") -> Column:
    """A failure is a rollback or a deploy whose status is exactly ``failure``."""
    return rollback_flag(rollback) | F.coalesce(col(status) == F.lit("failure"), F.lit(False))


def is_incident(rollback: Column | str = "is_rollback", status: Column | str = "deploy_status") -> Column:
    """An incident is a rollback or a status of ``failure`` or ``rolled_back``."""
    return rollback_flag(rollback) | F.coalesce(
        col(status).isin("failure", "rolled_back"), F.lit(False)
    )


def period(day: Column | str, cutoff: dt.date = C.AI_CUTOFF) -> Column:
    """``pre`` before the cutoff date, ``post`` on or after it."""
    return F.when(col(day) < F.lit(cutoff), F.lit("pre")).otherwise(F.lit("post"))


# --- AI-share bands -----------------------------------------------------------------------


def ai_band(share: Column | str = "ai_generated_pct") -> Column:
    """Left-closed bands: >= 0.7 high, >= 0.3 medium, otherwise (null too) low."""
    s = col(share)
    return (
        F.when(s >= F.lit(C.AI_BAND_HIGH), F.lit("high"))
        .when(s >= F.lit(C.AI_BAND_MEDIUM), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def ai_band_right_closed(share: Column | str = "ai_generated_pct") -> Column:
    """Right-closed bands (-0.01, 0.3], (0.3, 0.7], (0.7, 1.01]; else null."""
    s = col(share)
    return (
        F.when((s > F.lit(-0.01)) & (s <= F.lit(C.AI_BAND_MEDIUM)), F.lit("low"))
        .when((s > F.lit(C.AI_BAND_MEDIUM)) & (s <= F.lit(C.AI_BAND_HIGH)), F.lit("medium"))
        .when((s > F.lit(C.AI_BAND_HIGH)) & (s <= F.lit(1.01)), F.lit("high"))
    )


# --- DORA tiers ---------------------------------------------------------------------------

TIER_KINDS = ("frequency", "hours", "fraction")


def dora_tier(value: Column | str, kind: str) -> Column:
    """Elite/High/Medium/Low from an unrounded value; a null value is Low.

    ``kind`` is ``frequency`` (deploys per day, higher is better), ``hours``
    (lead time or recovery, lower is better) or ``fraction`` (failure rate).
    """
    v = col(value)
    if kind == "frequency":
        return (
            F.when(v >= F.lit(C.FREQ_ELITE), "Elite")
            .when(v >= F.lit(C.FREQ_HIGH), "High")
            .when(v >= F.lit(C.FREQ_MEDIUM), "Medium")
            .otherwise("Low")
        )
    if kind == "hours":
        edges = (C.HOURS_ELITE, C.HOURS_HIGH, C.HOURS_MEDIUM)
    elif kind == "fraction":
        edges = (C.CFR_ELITE, C.CFR_HIGH, C.CFR_MEDIUM)
    else:
        raise ValueError(f"unknown tier kind {kind!r}; expected one of {TIER_KINDS}")
    return (
        F.when(v < F.lit(edges[0]), "Elite")
        .when(v < F.lit(edges[1]), "High")
        .when(v < F.lit(edges[2]), "Medium")
        .otherwise("Low")
    )


# --- arithmetic ---------------------------------------------------------------------------


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    return F.lit(100.0) * ratio(num, den)


def hours(minutes: Column | str) -> Column:
    return col(minutes).cast("double") / F.lit(60.0)


def round_half_up(c: Column | str, scale: int) -> Column:
    """Half away from zero on the value's shortest decimal form (Spark ``round``)."""
    return F.round(col(c), scale)


def round_half_even(c: Column | str, scale: int) -> Column:
    """Half to even after scaling, as ``rint(x * 10^n) / 10^n``."""
    factor = float(10 ** scale)
    return F.rint(col(c) * F.lit(factor)) / F.lit(factor)


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100``; null when previous is 0 or null."""
    return F.try_divide(col(current) - col(previous), col(previous)) * F.lit(100.0)


def floor_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, rounded down (negative allowed)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(60_000_000.0)).cast("bigint")


# --- dates --------------------------------------------------------------------------------


def weekday_number(day: Column | str) -> Column:
    """ISO weekday, 1 = Monday .. 7 = Sunday."""
    return F.weekday(col(day)) + F.lit(1)


def is_weekday(day: Column | str) -> Column:
    return F.weekday(col(day)) < F.lit(5)


def day_name(day: Column | str) -> Column:
    """English day name, Monday .. Sunday."""
    return F.element_at(F.array(*[F.lit(n) for n in C.DAY_NAMES]), F.weekday(col(day)) + F.lit(1))


def month_name(day: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in C.MONTH_NAMES]), F.month(col(day)))


def time_key(day: Column | str) -> Column:
    """The integer ``yyyymmdd`` date key."""
    d = col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_of_key(key: Column | str) -> Column:
    """First day of the month of a ``yyyymmdd`` date key."""
    k = col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), F.pmod(F.floor(k / 100), F.lit(100)).cast("int"), F.lit(1))


def _weekday_index(day: Column) -> Column:
    # Weekdays strictly before ``day`` counted from Monday 1970-01-05.
    n = F.datediff(day, F.lit(dt.date(1970, 1, 5)))
    return F.lit(5) * F.floor(n / F.lit(7)) + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(start: Column | str, end: Column | str) -> Column:
    """Monday-to-Friday dates in ``[start, end]`` inclusive, never below 1.

    Closed form, no calendar join: weekdays before ``end + 1`` minus weekdays
    before ``start``.
    """
    s, e = col(start), col(end)
    count = _weekday_index(F.date_add(e, 1)) - _weekday_index(s)
    return F.greatest(F.lit(1), count).cast("int")


def month_start(day: Column | str) -> Column:
    return F.trunc(col(day), "month")


def calendar_sprint(day: Column | str) -> Column:
    """Two-week calendar sprint restarting each January: (day_of_year - 1) div 14 + 1."""
    return (F.floor((F.dayofyear(col(day)) - F.lit(1)) / F.lit(14)) + F.lit(1)).cast("int")
