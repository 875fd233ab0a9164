"""Staging of the raw feeds: typing, validation and reduction to current state.

Raw feeds arrive late, out of order and re-delivered. Staging never trusts
arrival order: the current state of an entity is the row with the greatest
``_ingested_at`` (plus a documented tie-break), chosen with the aggregate-based
:func:`deployscope.operators.latest.latest_per_key`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deployscope import config as C
from deployscope.operators.latest import latest_per_key

# Fields of a deployment document. They are read as text and typed afterwards,
# so one bad field nulls only itself.
DEPLOY_FIELDS = ("deploy_id", "pr_id", "repository_id", "creator_id", "environment", "status", "trigger", "created_at")
_CORRUPT = "_corrupt"
_PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in DEPLOY_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)

# ISO-8601 date-time with an optional fraction and a 'Z' or +hh:mm offset.
ISO_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})$"

REJECT_REASONS = ("unparseable_json", "missing_deploy_id", "bad_created_at", "unknown_environment", "unknown_status")


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC wall-clock ``timestamp_ntz``; null when not ISO-8601.

    'Z' and '+00:00' give the same wall clock; other offsets are shifted to UTC.
    """
    base = F.regexp_extract(text, ISO_TIMESTAMP, 1)
    offset = F.regexp_extract(text, ISO_TIMESTAMP, 3)
    local = F.when(base != "", base.try_cast("timestamp_ntz"))
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_minutes = F.when(
        offset.rlike(r"^[+-]\d{2}:\d{2}$"),
        sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    return local - F.make_dt_interval(mins=off_minutes)


def normalise_label(c: Column) -> Column:
    return F.lower(F.trim(c))


def parse_deploy_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with its document fields typed and a ``_json_ok`` flag.

    ``_json_ok`` is false when the payload is not a JSON object; all document
    fields are then null. Nothing is removed.
    """
    doc = F.from_json("payload", _PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})
    p = feed.select("event_id", "_ingested_at", doc.alias("_d"))
    ok = F.col("_d").isNotNull() & F.col(f"_d.{_CORRUPT}").isNull()

    def field(name: str) -> Column:
        return F.when(ok, F.col(f"_d.{name}"))

    return p.select(
        "event_id", "_ingested_at",
        ok.alias("_json_ok"),
        *[field(f).try_cast("bigint").alias(f) for f in ("deploy_id", "pr_id", "repository_id", "creator_id")],
        normalise_label(field("environment")).alias("environment"),
        normalise_label(field("status")).alias("status"),
        field("trigger").alias("trigger"),
        parse_iso_timestamp(field("created_at")).alias("created_at"),
    )


STAGED_COLUMNS = (
    "event_id", "_ingested_at", "deploy_id", "pr_id", "repository_id", "creator_id",
    "environment", "status", "trigger", "created_at",
)


def stage_typed(feed: DataFrame) -> DataFrame:
    """One typed row per feed row; unparseable documents give null fields."""
    return parse_deploy_feed(feed).select(*STAGED_COLUMNS)


def reject_reasons(parsed: DataFrame) -> DataFrame:
    """Adds ``reasons`` (failed checks, in check order) and ``is_valid``."""
    ok = F.col("_json_ok")
    checks = [
        ("missing_deploy_id", F.col("deploy_id").isNull()),
        ("bad_created_at", F.col("created_at").isNull()),
        ("unknown_environment", ~F.coalesce(F.col("environment").isin(*C.ENVIRONMENTS), F.lit(False))),
        ("unknown_status", ~F.coalesce(F.col("status").isin(*C.DEPLOY_STATUSES), F.lit(False))),
    ]
    reasons = F.when(~ok, F.array(F.lit("unparseable_json"))).otherwise(
        F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    )
    return parsed.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)


def is_stageable(parsed: DataFrame) -> Column:
    """A document can be staged when it parses, names a deploy and has an ISO timestamp."""
    return parsed["_json_ok"] & parsed["deploy_id"].isNotNull() & parsed["created_at"].isNotNull()


def staged_deploys(feed: DataFrame, *columns: str) -> DataFrame:
    """Current state of each deploy, whole or with ``columns``: its latest valid event (ties to the larger event_id)."""
    parsed = parse_deploy_feed(feed)
    valid = parsed.filter(is_stageable(parsed)).select(*STAGED_COLUMNS)
    return latest_per_key(_needed(valid, ["deploy_id", "_ingested_at", "event_id"], columns), ["deploy_id"], ["_ingested_at", "event_id"])


def _needed(feed: DataFrame, ordering: list[str], columns: tuple[str, ...]) -> DataFrame:
    """The feed with ``ordering`` and the asked columns, or whole if none are asked for. Long texts then stay unread."""
    return feed.select(*dict.fromkeys([*ordering, *columns])) if columns else feed


def current_pulls(pulls: DataFrame, *columns: str) -> DataFrame:
    """Per pr_id the latest snapshot, whole or with ``columns``; ties prefer a merge, then a close."""
    return latest_per_key(
        _needed(pulls, ["pr_id", "merged_at", "closed_at", "_ingested_at"], columns), ["pr_id"],
        [F.col("_ingested_at"), F.col("merged_at").isNotNull(), F.col("closed_at").isNotNull()],
    )


def current_issues(issues: DataFrame, *columns: str) -> DataFrame:
    """Per issue_key the latest snapshot, whole or with ``columns``; ties prefer a resolved one."""
    return latest_per_key(_needed(issues, ["issue_key", "resolved_at", "_ingested_at"], columns), ["issue_key"], [F.col("_ingested_at"), F.col("resolved_at").isNotNull()])


def distinct_commits(commits: DataFrame) -> DataFrame:
    """Each sha once: its latest delivery (re-deliveries normally repeat the same commit)."""
    return latest_per_key(commits, ["sha"], [F.col("_ingested_at")])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Each review once (its latest delivery), with its state trimmed and upper-cased."""
    return latest_per_key(reviews, ["review_id"], [F.col("_ingested_at")]).withColumn("state", F.upper(F.trim("state")))


def latest_usage(usage: DataFrame) -> DataFrame:
    """Per engineer, day and tool the latest re-pull of the usage figures."""
    return latest_per_key(usage, ["engineer_id", "usage_date", "tool"], [F.col("_ingested_at")])
