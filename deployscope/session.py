"""Session helpers: building a session and locating the shared store folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "deployscope") -> SparkSession:
    """A session with AQE on, the web UI off and UTC as the session zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def store_root(spark: SparkSession) -> str:
    """The shared folder jobs write their stored tables under.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Only a local-mode session without one
    gets a fresh scratch folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running store jobs")
    scratch = tempfile.mkdtemp(prefix="deployscope-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the store root."""
    root = store_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "runs", job, uuid.uuid4().hex)
    return path
