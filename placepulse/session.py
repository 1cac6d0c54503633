"""Spark session settings and the shared folder for materialised tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that matter for this workload at any scale: adaptive execution
# re-plans joins and coalesces small shuffles at run time, skew-join
# splitting protects the id and cell joins from hot keys, and UTC pins the
# date arithmetic of the recency features.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Category values that differ in case alone become columns of their own.
    "spark.sql.caseSensitive": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Model fits run tens of thousands of small jobs; a regular driver GC lets
    # the context cleaner drop their finished broadcasts and shuffle files.
    "spark.cleaner.periodicGC.interval": "5min",
    "spark.cleaner.referenceTracking.blocking": "false",
    # Keep the driver's record of finished work small: feature plans are
    # large, and thousands of retained jobs and plans fill the heap.
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Driver heap of a local session (the driver also runs every task).
LOCAL_DRIVER_MEMORY = "16g"


def build_session(
    app_name: str = "placepulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package's recommended settings.

    On a cluster, leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    if master and master.startswith("local"):
        # In local mode the driver JVM is the only executor; size its heap
        # for concurrent model fits unless the caller chose a size.
        if "spark.driver.memory" not in (extra_conf or {}):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables that every executor can reach.

    Uses the folder named by ``spark.checkpoint.dir``; a session without one
    uses a folder under ``spark.sql.warehouse.dir``, which executors share as
    well, and registers it as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or os.path.join(
        spark.conf.get("spark.sql.warehouse.dir"), "placepulse-shared"
    )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one written table."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")
