"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results (UTC hours, byte-order
# text) or for sane plans at any size (AQE re-plans shuffles at runtime).
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # rows hold whole texts: what a Python worker gets at a time stays small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs need; returns the session."""
    for key, value in _REQUIRED.items():
        spark.conf.set(key, value)
    if checkpoint_dir(spark) or _is_local(spark):
        work_root(spark)  # makes checkpoint() usable in every job
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when none is set."""
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return str(opt.get())
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process on one machine."""
    return spark.sparkContext.master.split("[")[0] == "local"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the session's checkpoint dir.

    Jobs write merged tables, facts and stream checkpoints under it, so it
    must be storage every executor sees (HDFS, object store, shared mount).
    """
    root = checkpoint_dir(spark)
    if not root and _is_local(spark):
        # Single-machine session: its local disk is the storage all its
        # executors share.
        root = tempfile.mkdtemp(prefix="hourloom-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(SparkContext.setCheckpointDir) before running jobs that write"
        )
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
