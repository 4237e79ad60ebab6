"""Spark session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for any zoned conversion, adaptive execution
# (coalesces small shuffles, splits skewed partitions) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames reading them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Partitioned writes (by batch, by day) keep up to 64 files open per task
    # instead of sorting every row of a task by the partition value first; a
    # task with more values than that falls back to sorting the rest.
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


def build_session(master: str | None = None, app_name: str = "basketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as the cluster names it in ``spark.checkpoint.dir``.

    In local mode every executor runs in one process on one machine, so when the
    setting is missing there a new local folder serves; on a cluster it must be set.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; it must name a folder that every executor shares")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/basketlens/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    Used where one aggregated intermediate feeds several consumers: it is computed
    once, survives executor loss, and cuts the lineage of the plans built on it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
