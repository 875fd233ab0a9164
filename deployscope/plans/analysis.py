"""Further delivery analyses: trends, segments, distributions, availability and cost.

Unlike the dashboard reports these return null, not 0, when a mean or share
has no values. Windows only ever run over already-aggregated rows (months per
squad, periods per repository) or over partitions bounded by a month, never
over all fact rows of one key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope import config as C
from deployscope.functions import expressions as X
from deployscope.operators.quantiles import count_values, percentile
from deployscope.plans.star import distinct_deploys, load_wide, production_deploys, with_date
from deployscope.sources.tables import read_table


def _prod(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_date(production_deploys(read_table(spark, base_dir, "deploy_facts")))


def _month_calendar(start: dt.date = C.DATA_START, end: dt.date = C.DATA_END) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))


# --- period over period ---------------------------------------------------------------------


def compute_kpi_period_over_period(facts: DataFrame) -> DataFrame:
    """Monthly KPIs against the previous month over a gap-free month calendar."""
    prod = with_date(production_deploys(facts))
    monthly = prod.groupBy("scenario", X.month_start("date_full").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(X.is_failure()).alias("_fail"),
        F.avg("lead_time_minutes").alias("_lead"),
        F.avg(F.when(X.is_failure(), F.col("recovery_time_minutes"))).alias("_rec"),
    )
    months = facts.select("scenario").distinct().select("scenario", _month_calendar().alias("month"))
    full = months.join(monthly, ["scenario", "month"], "left").select(
        "scenario", "month",
        F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("n_deploys"),
        X.pct("_fail", "_n").alias("cfr_pct"),
        X.hours("_lead").alias("lead_time_h"),
        X.hours("_rec").alias("mttr_h"),
    )
    long = full.unpivot(["scenario", "month"], ["n_deploys", "cfr_pct", "lead_time_h", "mttr_h"], "metric", "value")
    w = Window.partitionBy("scenario", "metric").orderBy("month")
    prev = F.lag("value").over(w)
    return long.withColumn("previous", prev).withColumn("delta_pct", X.pct_change("value", "previous"))


def kpi_period_over_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly production KPIs with the previous month's value and the change."""
    return compute_kpi_period_over_period(read_table(spark, base_dir, "deploy_facts"))


# --- grains and segments ----------------------------------------------------------------------


def grain_starts(day: Column) -> Column:
    """(grain, period_start) pairs of a date for day, week, sprint, month and quarter."""
    sprint_start = F.date_add(F.trunc(day, "year"), (X.calendar_sprint(day) - 1) * 14)
    pairs = [
        ("day", day),
        ("week", F.date_trunc("week", day).cast("date")),
        ("sprint", sprint_start),
        ("month", F.trunc(day, "month")),
        ("quarter", F.trunc(day, "quarter")),
    ]
    return F.array(*[F.struct(F.lit(g).alias("grain"), s.alias("period_start")) for g, s in pairs])


def compute_metrics_by_time_grain(prod: DataFrame) -> DataFrame:
    exploded = prod.select(
        "scenario", F.inline(grain_starts(F.col("date_full"))),
        X.is_failure().alias("_f"), "lead_time_minutes",
    )
    g = exploded.groupBy("scenario", "grain", "period_start").agg(
        F.count(F.lit(1)).alias("n_deploys"),
        F.count_if("_f").alias("n_failures"),
        F.avg("lead_time_minutes").alias("_lead"),
    )
    return g.select(
        "scenario", "grain", "period_start", "n_deploys", "n_failures",
        X.pct("n_failures", "n_deploys").alias("cfr_pct"), X.hours("_lead").alias("avg_lead_time_h"),
    )


def metrics_by_time_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production KPIs per day, week, sprint, month and quarter."""
    return compute_metrics_by_time_grain(_prod(spark, base_dir))


def compute_metrics_by_segment(wide: DataFrame) -> DataFrame:
    seniority_ai = F.concat_ws(
        "|", F.col("seniority_level"), F.when(F.col("uses_ai_tools"), "true").when(~F.col("uses_ai_tools"), "false")
    )
    seniority_ai = F.when(
        F.col("seniority_level").isNotNull() & F.col("uses_ai_tools").isNotNull(), seniority_ai
    )
    segments = [
        ("tech_stack", F.col("tech_stack")),
        ("service_type", F.col("service_type")),
        ("ai_tool_used", F.col("ai_tool_used")),
        ("deploy_trigger", F.col("deploy_trigger")),
        ("seniority_ai", seniority_ai),
    ]
    exploded = wide.select(
        "scenario",
        F.inline(F.array(*[F.struct(F.lit(s).alias("segment"), v.alias("segment_value")) for s, v in segments])),
        "is_failure", "lead_time_minutes", "pr_review_time_minutes",
    )
    g = exploded.groupBy("scenario", "segment", "segment_value").agg(
        F.count(F.lit(1)).alias("n_deploys"),
        F.avg(F.col("is_failure").cast("double")).alias("_fail"),
        F.avg("lead_time_minutes").alias("_lead"),
        F.avg("pr_review_time_minutes").alias("_review"),
    )
    return g.select(
        "scenario", "segment", "segment_value", "n_deploys",
        (F.lit(100.0) * F.col("_fail")).alias("cfr_pct"),
        X.hours("_lead").alias("avg_lead_time_h"), X.hours("_review").alias("avg_review_time_h"),
    )


def metrics_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production KPIs by tech stack, service type, AI tool, trigger and seniority with AI use."""
    return compute_metrics_by_segment(load_wide(spark, base_dir))


def effective_adoption_date(level: Column, stored: Column, cutoff: dt.date = C.AI_CUTOFF) -> Column:
    """Null for level ``none``, else the stored date, else the organisation cutoff."""
    return F.when(level == F.lit("none"), F.lit(None).cast("date")).otherwise(F.coalesce(stored, F.lit(cutoff)))


def compute_before_after_own_adoption(prod: DataFrame, repos: DataFrame) -> DataFrame:
    r = repos.select(
        "repository_id",
        effective_adoption_date(F.col("ai_adoption_level"), F.col("adoption_date")).alias("_adopted"),
    )
    j = prod.join(r, "repository_id")
    per = (
        F.when(F.col("_adopted").isNull(), "never")
        .when(F.col("date_full") < F.col("_adopted"), "pre")
        .otherwise("post")
    )
    fail = X.is_failure()
    g = j.groupBy("scenario", "repository_id", per.alias("period")).agg(
        F.count(F.lit(1)).alias("n_deploys"),
        F.avg(fail.cast("double")).alias("_fail"),
        F.avg("lead_time_minutes").alias("_lead"),
        F.avg("pr_review_time_minutes").alias("_review"),
        F.avg(F.when(fail, F.col("recovery_time_minutes"))).alias("_rec"),
    )
    return g.select(
        "scenario", "repository_id", "period", "n_deploys",
        (F.lit(100.0) * F.col("_fail")).alias("cfr_pct"), X.hours("_lead").alias("avg_lead_time_h"),
        X.hours("_review").alias("avg_review_time_h"), X.hours("_rec").alias("avg_mttr_h"),
    )


def before_after_own_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production KPIs per repository before and after its own adoption date."""
    return compute_before_after_own_adoption(_prod(spark, base_dir), read_table(spark, base_dir, "repositories"))


# --- distributions and correlation ---------------------------------------------------------------


def compute_review_time_distribution(wide: DataFrame) -> DataFrame:
    """Box statistics: quartiles, 1.5 x IQR whiskers and the outlier count.

    Rows are counted per group and minute; quartiles, whiskers and outliers
    all come from those counts, of which a group has one for each minute.
    """
    keys = ["scenario", "seniority_level", "uses_ai_tools"]
    v = "pr_review_time_minutes"
    rows = wide.filter(F.col(v).isNotNull())
    boxes = count_values(rows, keys, v).groupBy(*keys).agg(
        F.sum("n_rows").alias("n"), percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
        F.collect_list(F.struct(F.col(v).cast("double").alias("v"), "n_rows")).alias("_counts"),
    ).select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "_counts")
    boxes = boxes.withColumn("iqr", F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - F.lit(1.5) * F.col("iqr"), F.col("q3") + F.lit(1.5) * F.col("iqr")
    outside = F.filter("_counts", lambda c: (c["v"] < low) | (c["v"] > high))
    return boxes.select(
        *keys, "n", "q1", "median", "q3", "iqr",
        F.array_min(F.filter(F.col("_counts.v"), lambda x: x >= low)).alias("lower_whisker"),
        F.array_max(F.filter(F.col("_counts.v"), lambda x: x <= high)).alias("upper_whisker"),
        F.aggregate(outside, F.lit(0).cast("bigint"), lambda n, c: n + c["n_rows"]).alias("n_outliers"),
    )


def review_time_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review-time box statistics by engineer seniority and AI use."""
    return compute_review_time_distribution(load_wide(spark, base_dir))


def compute_ai_correlation(prod: DataFrame) -> DataFrame:
    """Pearson r of AI share with lead time, review time and failure (1/0)."""
    measures = [
        ("lead_time", F.col("lead_time_minutes").cast("double")),
        ("review_time", F.col("pr_review_time_minutes").cast("double")),
        ("failure", X.is_failure().cast("double")),
    ]
    pairs = prod.select(
        "scenario", F.col("ai_generated_pct").alias("x"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("y")) for m, v in measures])),
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = pairs.groupBy("scenario", "measure").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.var_samp("x").alias("_vx"), F.var_samp("y").alias("_vy"),
        F.corr("x", "y").alias("_r"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("scenario", "measure", "n_pairs", F.when(ok, F.col("_r")).alias("pearson_r"))


def ai_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of AI-generated share with lead time, review time and failure."""
    return compute_ai_correlation(_prod(spark, base_dir))


def compute_review_load_by_ai_share(wide: DataFrame, threshold: float = 0.6) -> DataFrame:
    share = F.col("ai_generated_pct")
    grp = F.when(share > F.lit(threshold), "above").when(share <= F.lit(threshold), "at_or_below")
    g = wide.filter(share.isNotNull()).groupBy("scenario", grp.alias("ai_group")).agg(
        F.count(F.lit(1)).alias("n_deploys"),
        F.avg("pr_review_time_minutes").alias("_review"),
        F.avg(F.col("lines_added") + F.col("lines_removed")).alias("avg_change_size"),
        F.count_if("is_failure").alias("n_failures"),
    )
    return g.select(
        "scenario", "ai_group", "n_deploys", X.hours("_review").alias("avg_review_time_h"),
        "avg_change_size", "n_failures", X.pct("n_failures", "n_deploys").alias("cfr_pct"),
    )


def review_load_by_ai_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review hours, change size and failures above and at-or-below 60% AI share."""
    return compute_review_load_by_ai_share(load_wide(spark, base_dir))


def compute_failure_by_time_slot(prod: DataFrame) -> DataFrame:
    hour = F.hour("timestamp_deploy")
    rows = prod.filter(X.is_weekday("date_full") & (hour >= 6))
    slot = (F.lit(6) + F.lit(3) * F.floor((hour - 6) / 3)).cast("int")
    g = rows.groupBy("scenario", X.weekday_number("date_full").cast("int").alias("weekday"), slot.alias("slot_start_hour")).agg(
        F.count(F.lit(1)).alias("deploys"), F.count_if(X.is_failure()).alias("failures")
    )
    return g.withColumn("cfr_pct", X.pct("failures", "deploys"))


def failure_by_time_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday production failure rate by three-hour slot from 06:00."""
    return compute_failure_by_time_slot(_prod(spark, base_dir))


# --- search and options --------------------------------------------------------------------------


def compute_pull_request_search(
    wide: DataFrame, scenario: str, text: str, lines: tuple[int, int], review: tuple[int, int],
    page: int = 2, page_size: int = 20, sort: str = "timestamp_deploy", descending: bool = True,
) -> DataFrame:
    """One page of matching deploys with 1-based positions, newest first or by the column ``sort``; nulls come last.

    Only the first ``page * page_size`` rows are ever ordered (a distributed
    top-k), so the page costs the same however many rows match.
    """
    hits = wide.filter(
        (F.col("scenario") == scenario)
        & F.coalesce(F.lower("pr_title").contains(text.lower()), F.lit(False))
        & F.col("lines_added").between(*lines)
        & F.col("pr_review_time_minutes").between(*review)
    )
    order = [F.desc_nulls_last(sort) if descending else F.asc_nulls_last(sort), F.col("deploy_id").asc()]
    columns = dict.fromkeys(["deploy_id", "pr_number", "pr_title", "repo_name", "timestamp_deploy", sort])
    head = hits.select(*columns).orderBy(*order).limit(page * page_size)
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("position") > (page - 1) * page_size).select(
        "position", "deploy_id", "pr_number", "pr_title", "repo_name", "timestamp_deploy"
    )


def pull_request_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 2 of scenario b's deploys titled with 'cache', within size and review ranges."""
    return compute_pull_request_search(load_wide(spark, base_dir), "b", "cache", (10, 500), (60, 1440))


def compute_cascading_repo_options(repos: DataFrame, squads: tuple[str, ...]) -> DataFrame:
    if not squads:
        return repos.select("repo_name").limit(0)
    return repos.filter(F.col("squad").isin(*squads)).select("repo_name").distinct()


def cascading_repo_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repository names of the Payments and Mobile squads."""
    return compute_cascading_repo_options(read_table(spark, base_dir, "repositories"), ("Payments", "Mobile"))


# --- alerts and verdicts ---------------------------------------------------------------------------


def _squad_months(wide: DataFrame) -> DataFrame:
    return wide.groupBy("scenario", "squad", X.month_start("date_full").alias("month")).agg(
        F.avg(F.col("is_failure").cast("double")).alias("_fail"),
        F.avg("lead_time_minutes").alias("_lead"),
        F.avg(F.when(F.col("is_failure"), F.col("recovery_time_minutes"))).alias("_rec"),
    ).select(
        "scenario", "squad", "month", (F.lit(100.0) * F.col("_fail")).alias("cfr_pct"),
        X.hours("_lead").alias("lead_time_h"), X.hours("_rec").alias("mttr_h"),
    )


def compute_threshold_alerts(wide: DataFrame, cfr_limit: float = 10.0, mttr_limit_h: float = 2.0) -> DataFrame:
    sm = _squad_months(wide)
    alerts = F.array(
        F.struct(F.lit("cfr").alias("alert"), F.col("cfr_pct").alias("value"),
                 (F.col("cfr_pct") > cfr_limit).alias("_hit")),
        F.struct(F.lit("mttr").alias("alert"), F.col("mttr_h").alias("value"),
                 (F.col("mttr_h") > mttr_limit_h).alias("_hit")),
    )
    return sm.select("scenario", "squad", "month", F.inline(alerts)).filter(F.coalesce("_hit", F.lit(False))).drop("_hit")


def threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squad-months whose failure rate exceeds 10% or mean recovery exceeds two hours."""
    return compute_threshold_alerts(load_wide(spark, base_dir))


def compute_trend_divergence(wide: DataFrame) -> DataFrame:
    sm = _squad_months(wide)
    w = Window.partitionBy("scenario", "squad").orderBy("month")
    sm = sm.withColumns({
        "_pm": F.lag("month").over(w), "_pc": F.lag("cfr_pct").over(w), "_pl": F.lag("lead_time_h").over(w),
    })
    adjacent = F.col("_pm") == F.add_months("month", -1)
    flags = F.array(
        F.struct(F.lit("cfr_crossed").alias("flag"),
                 (adjacent & (F.col("cfr_pct") > 10) & (F.col("_pc") <= 10)).alias("_hit")),
        F.struct(F.lit("speed_vs_stability").alias("flag"),
                 (adjacent & (F.col("lead_time_h") < F.col("_pl")) & (F.col("cfr_pct") > F.col("_pc"))).alias("_hit")),
    )
    return sm.select("scenario", "squad", "month", F.inline(flags)).filter(F.coalesce("_hit", F.lit(False))).drop("_hit")


def trend_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squad-months where the failure rate crosses 10% or speed rises while stability falls."""
    return compute_trend_divergence(load_wide(spark, base_dir))


def compute_adoption_verdict(
    wide: DataFrame, cutoff: dt.date = C.AI_CUTOFF, duration_tol: float = 10.0, cfr_tol_pts: float = 2.0
) -> DataFrame:
    """Healthy, toxic or bottleneck-shifted adoption per squad from pre/post changes.

    ``verdict_tree`` is the documented decision tree; ``verdict_profile`` matches
    the scenario profiles first-match (CFR rise, then review rise, then lead fall).
    """
    post = F.col("date_full") >= F.lit(cutoff)
    pre = ~post
    g = wide.groupBy("scenario", "squad").agg(
        F.avg(F.when(pre, F.col("lead_time_minutes"))).alias("_l0"),
        F.avg(F.when(post, F.col("lead_time_minutes"))).alias("_l1"),
        F.avg(F.when(pre, F.col("pr_review_time_minutes"))).alias("_r0"),
        F.avg(F.when(post, F.col("pr_review_time_minutes"))).alias("_r1"),
        F.avg(F.when(pre, F.col("is_failure").cast("double"))).alias("_f0"),
        F.avg(F.when(post, F.col("is_failure").cast("double"))).alias("_f1"),
    )
    lead = X.pct_change("_l1", "_l0")
    review = X.pct_change("_r1", "_r0")
    cfr = (F.col("_f1") - F.col("_f0")) * F.lit(100.0)
    g = g.select("scenario", "squad", lead.alias("lead_change_pct"), review.alias("review_change_pct"),
                 cfr.alias("cfr_change_pts"))
    L, R, Fp = F.col("lead_change_pct"), F.col("review_change_pct"), F.col("cfr_change_pts")
    known = L.isNotNull() & R.isNotNull() & Fp.isNotNull()
    lead_falls, cfr_rises = L < -duration_tol, Fp > cfr_tol_pts
    review_rises, review_falls = R > duration_tol, R < -duration_tol
    tree = (
        F.when(~(lead_falls & ~cfr_rises), "toxic")
        .when(~review_rises & ~review_falls, "healthy")
        .otherwise("bottleneck")
    )
    profile = (
        F.when(cfr_rises, "toxic").when(review_rises, "bottleneck").when(lead_falls, "healthy").otherwise("unchanged")
    )
    return g.select(
        "scenario", "squad", "lead_change_pct", "review_change_pct", "cfr_change_pts",
        F.when(known, tree).alias("verdict_tree"), F.when(known, profile).alias("verdict_profile"),
    )


def adoption_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adoption diagnosis per squad from the change in lead time, review time and failures."""
    return compute_adoption_verdict(load_wide(spark, base_dir))


def compute_squad_success_share(wide: DataFrame) -> DataFrame:
    g = wide.groupBy("scenario", "squad", "deploy_status").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("scenario", "squad"))
    return g.withColumn("share", F.col("n") / total)


def squad_success_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each deploy outcome's share of its squad's production deploys."""
    return compute_squad_success_share(load_wide(spark, base_dir))


def compute_audience_views(wide: DataFrame) -> DataFrame:
    """Executive view: per-squad totals with no name, handle or engineer id."""
    g = wide.groupBy("scenario", "squad").agg(
        F.count(F.lit(1)).alias("n_deploys"),
        F.count_if("is_failure").alias("n_failures"),
        F.avg("lead_time_minutes").alias("_lead"),
        F.count_distinct("engineer_id").alias("n_engineers"),
    )
    return g.select(
        "scenario", "squad", "n_deploys", "n_failures", X.pct("n_failures", "n_deploys").alias("cfr_pct"),
        X.hours("_lead").alias("avg_lead_time_h"), "n_engineers",
    )


def audience_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The executive audience view of delivery per squad."""
    return compute_audience_views(load_wide(spark, base_dir))


# --- availability, cost and return ------------------------------------------------------------------


def merged_downtime_by_month(outages: DataFrame, keys: list[str]) -> DataFrame:
    """Minutes per month covered by the union of ``[start, end)`` outage intervals.

    The covered length of a union adds up over disjoint time slices, so
    intervals are first cut at hour boundaries and merged per (keys, hour): no
    window ever holds more than one hour of outages of one key, however many
    deploys that key has. Within an hour, a running maximum of earlier ends
    starts a new island whenever an interval begins after everything before it
    has ended. Hours are then summed per month.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    pieces = outages.select(
        *keys, "start", "end",
        F.explode(F.sequence(F.date_trunc("hour", "start"),
                             F.date_trunc("hour", F.col("end") - F.expr("INTERVAL 1 MICROSECOND")),
                             hour)).alias("hour"),
    ).select(
        *keys, "hour",
        F.greatest(F.col("start"), F.col("hour")).alias("s"),
        F.least(F.col("end"), F.col("hour") + hour).alias("e"),
    )
    w = Window.partitionBy(*keys, "hour").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = pieces.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
    islands = islands.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy(*keys, "hour", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    micros = F.timestamp_diff("MICROSECOND", F.col("s"), F.col("e"))
    month = F.trunc(F.col("hour").cast("date"), "month").alias("month")
    per_month = merged.groupBy(*keys, month).agg(F.sum(micros).alias("_us"))
    return per_month.select(*keys, "month", (F.col("_us") / F.lit(60_000_000.0)).alias("downtime_minutes"))


def compute_availability_sla(facts: DataFrame, horizon_end: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    prod = production_deploys(facts)
    end = F.least(
        F.col("timestamp_deploy") + F.make_dt_interval(mins=F.col("recovery_time_minutes")),
        X.ntz(horizon_end),
    )
    outages = prod.filter(X.is_failure() & F.col("recovery_time_minutes").isNotNull()).select(
        "scenario", "repository_id", F.col("timestamp_deploy").alias("start"), end.alias("end")
    ).filter(F.col("end") > F.col("start"))
    down = merged_downtime_by_month(outages, ["scenario", "repository_id"])
    frame = prod.select("scenario", "repository_id").distinct().select(
        "scenario", "repository_id", _month_calendar().alias("month")
    )
    j = frame.join(down, ["scenario", "repository_id", "month"], "left")
    month_minutes = F.datediff(F.add_months("month", 1), F.col("month")).cast("double") * F.lit(1440.0)
    dm = F.coalesce(F.col("downtime_minutes"), F.lit(0.0))
    avail = F.lit(1.0) - dm / month_minutes
    return j.select(
        "scenario", "repository_id", "month", dm.alias("downtime_minutes"), avail.alias("availability"),
        (avail >= F.lit(0.999)).alias("meets_999"), (avail >= F.lit(0.9995)).alias("meets_9995"),
    )


def availability_sla(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly availability per repository from merged production outages."""
    return compute_availability_sla(read_table(spark, base_dir, "deploy_facts"))


def _rate_map(rates: dict) -> Column:
    return F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])


def compute_failure_cost(prod: DataFrame, repos: DataFrame, rates: C.FailureCostRates = C.FailureCostRates()) -> DataFrame:
    inc = prod.filter(X.is_failure() & F.col("recovery_time_minutes").isNotNull()).join(
        repos.select("repository_id", "squad", "criticality_level"), "repository_id"
    )
    crit = F.col("criticality_level")
    revenue = F.coalesce(F.element_at(_rate_map(rates.revenue_per_minute), crit), F.lit(0.0))
    churn = F.coalesce(F.element_at(_rate_map(rates.churn_risk), crit), F.lit(0.0))
    m = F.col("recovery_time_minutes")
    cost = m * revenue + m / F.lit(60.0) * F.lit(rates.hourly_fix_rate) + churn * F.lit(rates.customer_lifetime_value)
    return inc.groupBy("scenario", "squad").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.sum(m).cast("bigint").alias("downtime_minutes"),
        F.sum(cost).alias("total_cost"),
    )


def failure_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of production incidents per squad from downtime, fix effort and churn."""
    return compute_failure_cost(_prod(spark, base_dir), read_table(spark, base_dir, "repositories"))


def compute_delivery_roi(prod: DataFrame, repos: DataFrame, rates: C.RoiRates = C.RoiRates()) -> DataFrame:
    j = prod.join(repos.select("repository_id", "squad"), "repository_id")
    feature = (F.col("deploy_status") == "success") & F.coalesce(
        F.lower(F.ltrim("pr_title")).startswith("feat:"), F.lit(False)
    )
    g = j.groupBy("scenario", "squad", X.month_start("date_full").alias("month")).agg(
        F.count_if(feature).alias("features"), F.count_distinct("engineer_id").alias("engineers")
    )
    roi = F.col("features") * F.lit(rates.value_per_feature) - (
        F.lit(rates.infrastructure_per_squad_month) + F.col("engineers") * F.lit(rates.cost_per_engineer_month)
    )
    return g.withColumn("roi", roi)


def delivery_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly return on delivery per squad."""
    return compute_delivery_roi(_prod(spark, base_dir), read_table(spark, base_dir, "repositories"))
