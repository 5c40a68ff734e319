"""Session helpers: a tuned local session for development and scratch-folder lookup."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tillwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew-join splitting, no web UI, and
    checkpoint files removed by Spark once the data they hold is no longer referenced.
    On a cluster, pass the cluster's own master and leave the rest to its defaults.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    Raises when the session names none: jobs that keep state or cut lineage need a
    folder every executor can reach, and only the deployment knows where that is.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str, explicit: str | None = None) -> str:
    """A fresh folder for one run of one job, under the session's checkpoint folder."""
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/tillwise-{purpose}-{uuid.uuid4().hex[:12]}"
