"""Spark session helpers and the shared work folder.

Jobs that land data (raw batches, run-log rows, view snapshots) need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; the helpers below read it from the session and
only fall back to a fresh local temporary folder when it is unset on a single
machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every lakeloom session relies on: UTC so timestamp text keeps its
# wall-clock value, AQE for runtime re-planning (partition coalescing and skew
# splitting), and strict timestamp typing for JDBC sources.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeloom",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings lakeloom expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one if unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that value
    always wins.  Only when nothing is configured on a single machine (a laptop
    or a test) is a new temporary folder created and registered; on a cluster
    each machine would see only its own part of such a folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext._conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="lakeloom-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/lakeloom-{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A name no other query of the session uses (observations, temp views)."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in prefix)
    return f"{safe}_{uuid.uuid4().hex[:12]}"
