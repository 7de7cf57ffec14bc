"""Session settings and shared work folders.

Jobs that store stages, checkpoints or outputs keep them below the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
cluster.  Only a local session with no such setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast switching) and Arrow transfer.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "trellis", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or an earlier ``setCheckpointDir``.
    When neither is set and the master is local, a fresh folder is made and
    registered; on a cluster an unset folder is an error, since a
    machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="trellis-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path below the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/trellis-work/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a stored table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
