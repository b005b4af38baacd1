"""Session settings and the shared work folder.

Jobs that write tables (dimensions, repaired tables, exports, stream sinks)
place them under the folder the cluster names in `spark.checkpoint.dir`, which
must be shared storage on a cluster. A folder is only chosen here when the
session has none, as in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """A session tuned for the jobs here: UTC, adaptive execution, skew joins."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    ensure_work_dir(spark)
    return spark


def ensure_work_dir(spark: SparkSession) -> str:
    """The shared work folder named by `spark.checkpoint.dir`.

    Only a local session without one gets a folder under the system temp
    folder; on a cluster the setting must name shared storage.
    """
    current = spark.conf.get(WORK_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {WORK_DIR_KEY} to a folder on shared storage")
        current = os.path.join(tempfile.gettempdir(), "tillroll-work")
        spark.conf.set(WORK_DIR_KEY, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([ensure_work_dir(spark), *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused, so no run overwrites another."""
    return work_path(spark, "tillroll", job, uuid.uuid4().hex)
