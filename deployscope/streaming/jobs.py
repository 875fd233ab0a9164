"""Structured Streaming jobs over landed feed files.

Every job reads a feed as a file stream, keeps its progress in a checkpoint
folder and can be stopped and restarted at any point: a restart resumes from
the last committed batch. Each batch only appends plain Parquet rows, and readers
take the newest row per key with an aggregate. So a batch replayed after a
failure counts once, older events never replace newer state, whatever order
files land in, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deployscope.functions import expressions as X
from deployscope.operators.quantiles import count_values, mean, percentile
from deployscope.operators import staging as S
from deployscope.operators.joins import null_safe_join
from deployscope.operators.latest import latest_per_key
from deployscope.plans.star import distinct_deploys
from deployscope.session import run_folder


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files as they land in ``folder``.

    They are the part files of the folder ``<name>.parquet`` if there is one,
    else the files named ``<name>.parquet`` or ``<name>-*.parquet``.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    store = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(table) and store.getFileStatus(table).isDirectory():
        folder, name = f"{folder}/{name}.parquet", ""
    schema = spark.read.parquet(f"{folder}/{name}*.parquet" if name else folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_job(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], available_now: bool = True) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# --- raw ingest -------------------------------------------------------------------------------


def start_raw_ingest(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every landed row unchanged to ``sink``, partitioned by ingestion date.

    The file sink's commit log makes the output exactly-once across restarts.
    """
    out = stream.withColumn("ingest_date", F.to_date("_ingested_at"))
    w = (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .partitionBy("ingest_date").outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def raw_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the deployment feed into the raw store; return the stored rows."""
    root = run_folder(spark, "raw_incremental_ingest")
    run_until_caught_up(start_raw_ingest(table_stream(spark, base_dir, "deploy_feed"), f"{root}/raw", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/raw").select("event_id", "_ingested_at", "payload", "ingest_date")


# --- monthly metric refresh ------------------------------------------------------------------------


def monthly_production_metrics(facts: DataFrame) -> DataFrame:
    """Production delivery metrics per scenario and month, each deploy counted once."""
    prod = distinct_deploys(facts.filter(X.is_production()))
    fail = X.is_failure()
    prod = prod.withColumn("month", X.month_start(F.to_date("timestamp_deploy")))
    keys = ["scenario", "month"]
    recovery = F.when(fail, F.col("recovery_time_minutes"))
    counts = count_values(
        prod, keys, "lead_time_minutes", F.count_if(fail).alias("_fail"), F.sum(recovery).alias("_rec"), F.count(recovery).alias("_n_rec"),
    )
    g = counts.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_deploys"),
        F.sum("_fail").alias("n_failures"),
        mean("lead_time_minutes").alias("_lead"),
        percentile("lead_time_minutes", 0.5).alias("_med"),
        X.ratio(F.sum("_rec"), F.sum("_n_rec")).alias("_rec"),
    )
    return g.select(
        "scenario", "month", "n_deploys", "n_failures", X.pct("n_failures", "n_deploys").alias("cfr_pct"),
        X.hours("_lead").alias("avg_lead_time_h"), X.hours("_med").alias("median_lead_time_h"),
        X.hours("_rec").alias("avg_recovery_h"),
    )


METRIC_KEYS = ["scenario", "month"]


def metric_refresh_handler(history: str, table: str) -> Callable[[DataFrame, int], None]:
    """Per batch: keep the batch's rows, then recompute every month it touches and append the new figures.

    Quantiles and distinct counts do not add up across batches, so touched
    months are recomputed from all rows kept so far; replays and late rows are
    therefore harmless. The rows are stored by month, so only touched months are read.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("month", X.month_start(F.to_date("timestamp_deploy"))).filter("scenario IS NOT NULL AND month IS NOT NULL")
        rows.hint("rebalance", F.col("month")).write.mode("append").partitionBy("month").parquet(history)
        touched = rows.select(*METRIC_KEYS).distinct()
        months = [r.month for r in touched.select("month").distinct().collect()]
        if not months:
            return
        kept = batch.sparkSession.read.schema(rows.schema).parquet(history).filter(F.col("month").isin(months))
        figures = monthly_production_metrics(kept.join(touched, METRIC_KEYS, "left_semi").drop("month"))
        figures.withColumn("batch", F.lit(epoch_id)).write.mode("append").parquet(table)

    return handle


def start_metric_refresh(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    return _batch_job(stream, f"{root}/_checkpoint", metric_refresh_handler(f"{root}/history", f"{root}/monthly_metrics"), available_now)


def read_monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The newest figures of each scenario and month."""
    return latest_per_key(spark.read.parquet(f"{root}/monthly_metrics"), METRIC_KEYS, [F.col("batch")]).drop("batch")


def incremental_metric_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep monthly production metrics current as deploy fact rows stream in."""
    root = run_folder(spark, "incremental_metric_refresh")
    run_until_caught_up(start_metric_refresh(table_stream(spark, base_dir, "deploy_facts"), root))
    return read_monthly_metrics(spark, root)


# --- current-state upserts --------------------------------------------------------------------------

def deploy_order() -> list:
    """Newest event first: later landing, then the larger event id."""
    return [F.col("_ingested_at"), F.col("event_id")]


def _log_deploys(batch: DataFrame, log: str, quarantine: str) -> None:
    """Quarantine a batch's invalid documents and append each deploy's newest valid event to the log."""
    parsed = S.parse_deploy_feed(batch).persist()
    try:
        ok = S.is_stageable(parsed)
        S.reject_reasons(parsed.filter(~ok)).select(*S.STAGED_COLUMNS, "reasons").write.mode("append").parquet(quarantine)
        latest_per_key(parsed.filter(ok).select(*S.STAGED_COLUMNS), ["deploy_id"], deploy_order()).write.mode("append").parquet(log)
    finally:
        parsed.unpersist()


def deploy_upsert_handler(log: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, epoch_id: _log_deploys(batch, log, quarantine)


def current_deploy_state(spark: SparkSession, log: str) -> DataFrame:
    """The current-state table: the newest event of each deploy."""
    return latest_per_key(spark.read.parquet(log), ["deploy_id"], deploy_order())


def start_deploy_upsert(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    return _batch_job(stream, f"{root}/_checkpoint", deploy_upsert_handler(f"{root}/state", f"{root}/quarantine"), available_now)


def deploy_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream deployment events into a current-state table per deploy."""
    root = run_folder(spark, "deploy_status_upsert")
    run_until_caught_up(start_deploy_upsert(table_stream(spark, base_dir, "deploy_feed"), root))
    return current_deploy_state(spark, f"{root}/state").select(
        "deploy_id", "repository_id", "environment", "status", "created_at",
        F.col("event_id").alias("last_event_id"), F.col("_ingested_at").alias("last_ingested_at"),
    )


def pull_order() -> list:
    """Newest snapshot first; ties prefer a merge, then a close."""
    return [F.col("_ingested_at"), F.col("merged_at").isNotNull(), F.col("closed_at").isNotNull()]


def start_pulls_merge(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Append each batch's newest snapshot per pull request."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        latest_per_key(batch, ["pr_id"], pull_order()).write.mode("append").parquet(f"{root}/state")

    return _batch_job(stream, f"{root}/_checkpoint", handle, available_now)


def current_pulls_state(spark: SparkSession, log: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(log), ["pr_id"], pull_order())


def pulls_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge streamed pull-request snapshots into a current table keyed by pr_id."""
    root = run_folder(spark, "pulls_current_merge")
    run_until_caught_up(start_pulls_merge(table_stream(spark, base_dir, "pulls"), root))
    return current_pulls_state(spark, f"{root}/state").select(
        "pr_id", "state", "title", "branch", "opened_at", "merged_at", "closed_at", "_ingested_at"
    )


# --- failure alerts -----------------------------------------------------------------------------------


def daily_failure_rates(state: DataFrame) -> DataFrame:
    """Production deploys, failures and failure rate per repository and day."""
    prod = state.filter((F.col("environment") == "production") & (F.col("status") != "in_progress"))
    g = prod.groupBy("repository_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deploys"),
        F.count_if(F.col("status").isin("failure", "rolled_back")).alias("failures"),
    )
    return g.withColumn("cfr", X.ratio("failures", "deploys"))


RATE_KEYS = ["repository_id", "day"]


def alert_handler(log: str, quarantine: str, daily: str) -> Callable[[DataFrame, int], None]:
    """Per batch: log its events, then append new figures of every repository on every day it touches.

    A day is touched when any logged event of a deploy in the batch is dated on
    it, now or before. Repositories left without deploys on it get a row of
    none, so their old figures no longer count.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _log_deploys(batch, log, quarantine)
        known = batch.sparkSession.read.parquet(log).select(
            "deploy_id", "_ingested_at", "event_id", "repository_id", "environment", "status", "created_at", F.to_date("created_at").alias("day"))
        days = known.join(S.staged_deploys(batch).select("deploy_id"), "deploy_id", "left_semi").select("day").distinct()
        rates = daily_failure_rates(latest_per_key(known, ["deploy_id"], deploy_order()).join(days, "day", "left_semi"))
        seen = known.join(days, "day", "left_semi").select(*RATE_KEYS).distinct()
        null_safe_join(seen, rates, RATE_KEYS, "left").withColumn("batch", F.lit(epoch_id)).write.mode("append").parquet(daily)

    return handle


def start_failure_alerts(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    handler = alert_handler(f"{root}/state", f"{root}/quarantine", f"{root}/daily_rates")
    return _batch_job(stream, f"{root}/_checkpoint", handler, available_now)


def read_alerts(spark: SparkSession, root: str, threshold: float = 0.10) -> DataFrame:
    newest = latest_per_key(spark.read.parquet(f"{root}/daily_rates"), RATE_KEYS, [F.col("batch")])
    return newest.filter(F.col("cfr") > threshold).select("repository_id", "day", "deploys", "failures", "cfr")


def streaming_failure_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily production failure-rate alerts per repository from the streamed deployment feed."""
    root = run_folder(spark, "streaming_failure_alerts")
    run_until_caught_up(start_failure_alerts(table_stream(spark, base_dir, "deploy_feed"), root))
    return read_alerts(spark, root)


def batch_failure_alerts(feed: DataFrame, threshold: float = 0.10) -> DataFrame:
    """The same alerts computed in one batch over the whole feed."""
    rates = daily_failure_rates(S.staged_deploys(feed))
    return rates.filter(F.col("cfr") > threshold).select("repository_id", "day", "deploys", "failures", "cfr")

