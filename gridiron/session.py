"""Spark session defaults and the shared working folder for materialized state."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str | None = None, app: str = "gridiron", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    Extra keyword settings are passed with dots written as underscores, e.g.
    ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The checkpoint directory (``spark.checkpoint.dir``) is the folder every
    executor can reach; jobs keep stored tables and stream checkpoints there.
    Only a local-mode session (a laptop run or a test) without one gets a
    fresh local folder; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            base = tempfile.mkdtemp(prefix="gridiron-")
            log.warning("spark.checkpoint.dir is unset; using local folder %s", base)
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part}"
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared directory (not yet created)."""
    return shared_dir(spark, "gridiron", f"{name}-{uuid.uuid4().hex[:12]}")
