"""Shared parameters: dates, DORA tier thresholds and dashboard filters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The organisation-wide AI adoption date; "post" means on or after it.
AI_CUTOFF = dt.date(2025, 3, 1)

# The span the delivery data covers, inclusive.
DATA_START = dt.date(2024, 1, 1)
DATA_END = dt.date(2025, 12, 31)

# Monday-to-Friday dates in DATA_START..DATA_END.
WEEKDAYS_IN_DATA = 523

# Deployment environments and statuses as the feeds spell them.
ENVIRONMENTS = ("production", "staging", "canary")
DEPLOY_STATUSES = ("success", "failure", "rolled_back", "partial", "in_progress")

# DORA tier cut-offs. Deploy frequency is "at least"; durations and the
# failure fraction are "strictly below".
FREQ_ELITE, FREQ_HIGH, FREQ_MEDIUM = 1.0, 1.0 / 7.0, 1.0 / 30.0
HOURS_ELITE, HOURS_HIGH, HOURS_MEDIUM = 1.0, 24.0, 168.0
CFR_ELITE, CFR_HIGH, CFR_MEDIUM = 0.05, 0.10, 0.15

# AI-share band edges (left-closed in the metric queries).
AI_BAND_MEDIUM, AI_BAND_HIGH = 0.3, 0.7

# English day and month names, Monday first and January first.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Role per seniority level.
ROLE_BY_SENIORITY = {
    "L1": "Junior Engineer",
    "L2": "Pleno Engineer",
    "L3": "Senior Engineer",
    "L4": "Staff Engineer",
    "L5": "Tech Lead",
    "L6": "Tech Lead",
}

# Criticality by service type when a repository has none stored.
CRITICALITY_BY_SERVICE_TYPE = {
    "api": "high",
    "worker": "medium",
    "frontend": "medium",
    "library": "low",
    "data_job": "low",
}
DEFAULT_CRITICALITY = "medium"


@dataclass(frozen=True)
class SliceFilter:
    """A dashboard slice: squads, repositories, inclusive dates and AI mode.

    ``squads``/``repos`` of ``None`` mean "all"; an empty tuple selects nothing.
    ``ai_mode`` is ``all``, ``with_ai`` (adoption level not ``none``) or
    ``without_ai`` (level ``none``).
    """

    squads: tuple[str, ...] | None = None
    repos: tuple[str, ...] | None = None
    start: dt.date = DATA_START
    end: dt.date = DATA_END
    ai_mode: str = "all"


@dataclass(frozen=True)
class FailureCostRates:
    """Caller-supplied rates for pricing production incidents."""

    revenue_per_minute: dict = field(
        default_factory=lambda: {"critical": 1000.0, "high": 300.0, "medium": 50.0, "low": 10.0}
    )
    churn_risk: dict = field(
        default_factory=lambda: {"critical": 0.02, "high": 0.01, "medium": 0.005, "low": 0.001}
    )
    hourly_fix_rate: float = 120.0
    customer_lifetime_value: float = 5000.0


@dataclass(frozen=True)
class RoiRates:
    """Caller-supplied figures for the monthly delivery return."""

    conversion_lift: float = 0.002
    users: float = 1_000_000.0
    revenue_per_user: float = 1.5
    infrastructure_per_squad_month: float = 5000.0
    cost_per_engineer_month: float = 10000.0

    @property
    def value_per_feature(self) -> float:
        return self.conversion_lift * self.users * self.revenue_per_user
