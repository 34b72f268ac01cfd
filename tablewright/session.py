"""Session helpers: where a job keeps its tables and checkpoints.

Tables, checkpoints and quality logs live under one storage root.  On a
cluster that root must be a shared, fault-tolerant folder, so it is taken from
the session's ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder, and the setting is then filled in so
later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local session with neither gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor or the driver.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder; "
            "tables and stream checkpoints must outlive any single machine"
        )
    root = tempfile.mkdtemp(prefix="tablewright-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    return root


def new_storage_root(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
