"""Spark session and shared-folder helpers.

Every job that stores a table or cuts lineage writes under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage (HDFS, S3, ...); only a local-mode session without the setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the plans in this package: adaptive execution
# re-plans joins at run time (broadcast when a side proves small, skew
# splitting when a key is hot) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "nearbite", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_folder(spark)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The reliable folder for checkpoints and stored tables.

    Uses the session's checkpoint directory, else ``spark.checkpoint.dir``.
    Only when neither is set and the session runs in local mode does it make a
    private temporary folder; a cluster session without the setting fails.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="nearbite-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/nearbite/{purpose}-{uuid.uuid4().hex[:12]}"


def named_folder(spark: SparkSession, purpose: str) -> str:
    """The folder of a job's tables and checkpoints.

    With the setting ``spark.nearbite.store`` it is a lasting folder of that
    name, which later runs find again; otherwise it is fresh.
    """
    name = spark.conf.get("spark.nearbite.store", None)
    if not name:
        return run_folder(spark, purpose)
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    return f"{base.rstrip('/')}/nearbite-{name}/{purpose}"


def run_id(spark: SparkSession) -> str:
    """``spark.nearbite.runId``, by which a restarted run knows its finished jobs, or a new one."""
    return spark.conf.get("spark.nearbite.runId", None) or uuid.uuid4().hex[:12]
