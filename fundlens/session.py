"""Spark session helpers shared by jobs, streams and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fundlens session wants: adaptive execution for runtime
# re-planning (coalescing small shuffles, splitting skewed partitions),
# UTC so that date arithmetic never depends on the host's zone, and
# overwrite of only the partitions a write touches.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fundlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings fundlens relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    In local mode (one machine) an unset folder is replaced by a fresh
    temporary one; on a cluster it must be configured, because only a
    shared folder survives the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundlens-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's intermediate tables in the shared checkpoint area.

    Jobs that are not given an explicit output location publish here, so the
    location is always visible to every executor of the cluster.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no spark.checkpoint.dir is configured; pass an explicit output path "
            "or configure a shared checkpoint folder for the cluster")
    return f"{base.rstrip('/')}/fundlens-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` reliably so later stages do not recompute its lineage.

    Uses a reliable checkpoint in the cluster's shared checkpoint folder,
    which survives the loss of executors.  Without a configured folder the
    frame is persisted with replication instead.
    """
    from pyspark import StorageLevel

    if checkpoint_dir(df.sparkSession):
        # persist first: writing a reliable checkpoint otherwise computes the plan a second time
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return df.checkpoint(eager=True)
        finally:
            df.unpersist()
    return df.persist(StorageLevel.MEMORY_AND_DISK_2)
