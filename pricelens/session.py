"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder that the
cluster names in ``spark.checkpoint.dir``. It must be shared storage on a
cluster; only a local session gets a fresh temporary folder when none is set.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "pricelens", master: str | None = None, shuffle_partitions: int | None = None):
    """A session with adaptive execution on and the Spark UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    When neither the context nor the conf names one and the session is local, a
    new temporary folder is made and set; a cluster session without one is an
    error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    local = tempfile.mkdtemp(prefix="pricelens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "pricelens", f"{label}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the session's checkpoint folder, naming one first when a local session has none.

    A reliable checkpoint writes the rows to shared storage and cuts the
    lineage, so a lost executor does not force the plan above it to rerun.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
