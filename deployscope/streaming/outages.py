"""Alerts on production outages while they run, kept right as late documents arrive.

Each batch appends the newest document per deploy to a log, works out which
outages have lasted over two hours by the latest deploy's clock, and appends a
notice for every alert that is new, closed or withdrawn since the notices of
earlier batches. A replayed batch writes the same notices again, which readers
take once, so a stop at any point neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deployscope.functions import expressions as X
from deployscope.operators import staging as S
from deployscope.operators.derive import derive_recovery_time
from deployscope.operators.latest import latest_per_key
from deployscope.session import run_folder
from deployscope.streaming.jobs import run_until_caught_up, table_stream

ALERT_HOURS = 2
STATE = "deploy_id bigint, event_id bigint, _ingested_at timestamp_ntz, repository_id bigint, environment string, status string, created_at timestamp_ntz"
NOTICE = "deploy_id bigint, repository_id bigint, failed_at timestamp_ntz, restored_at timestamp_ntz, active boolean, batch bigint"


def long_outages(deploys: DataFrame) -> DataFrame:
    """Outages of over ALERT_HOURS, given each deploy's current state: deploy_id, repository_id, failed_at, restored_at."""
    production = deploys.where("environment = 'production'")
    clock = deploys.agg(F.max("created_at")).first()[0]
    failed = production.select("deploy_id", "repository_id", F.col("created_at").alias("failed_at"))
    events = derive_recovery_time(production).where("is_failure_event").select("deploy_id", "restored_at")
    lasted = F.coalesce("restored_at", X.ntz(clock) if clock else F.lit(None)) - F.col("failed_at")
    return failed.where("repository_id IS NOT NULL").join(events, "deploy_id").where(lasted > F.make_dt_interval(hours=F.lit(ALERT_HOURS)))


def latest_notices(notices: DataFrame) -> DataFrame:
    """The newest notice of each deploy."""
    return latest_per_key(notices, ["deploy_id"], [F.col("batch")])


def alert_handler(root: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        columns = [c.split()[0] for c in STATE.split(", ")]
        S.staged_deploys(batch).select(columns).write.mode("append").parquet(f"{root}/deploys")
        known = spark.read.schema(STATE).parquet(f"{root}/deploys")
        now = long_outages(latest_per_key(known, ["deploy_id"], [F.col("_ingested_at"), F.col("event_id")])).withColumn("active", F.lit(True))
        told = latest_notices(spark.read.schema(NOTICE).parquet(f"{root}/notices").where(F.col("batch") < epoch_id)).where("active").drop("batch")
        withdrawn = told.join(now, "deploy_id", "left_anti").withColumn("active", F.lit(False))
        changed = now.exceptAll(told).unionByName(withdrawn)
        changed.withColumn("batch", F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(f"{root}/notices")

    return handle


def start_outage_alerts(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Start or resume the alerts kept under ``root``."""
    for name, schema in (("deploys", STATE), ("notices", NOTICE)):
        stream.sparkSession.createDataFrame([], schema).write.mode("append").parquet(f"{root}/{name}")
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(alert_handler(root)).trigger(**trigger).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that stand: of running outages, and of those that ended after more than ALERT_HOURS."""
    standing = latest_notices(spark.read.schema(NOTICE).parquet(f"{root}/notices")).where("active")
    return standing.select("deploy_id", "repository_id", "failed_at", (F.col("failed_at") + F.make_dt_interval(hours=F.lit(ALERT_HOURS))).alias("alert_at"), "restored_at")


def open_outage_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the deployment feed into alerts on long production outages."""
    root = run_folder(spark, "open_outage_alerts")
    run_until_caught_up(start_outage_alerts(table_stream(spark, base_dir, "deploy_feed"), root))
    return read_alerts(spark, root)
