"""Session settings and shared locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Window labels, epoch conversions and text labels are all defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    # a payload may repeat a field; the last one counts
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it.  When the
    setting is missing on a local session (as in tests) a folder of our own
    is created and registered; on a cluster the setting is required, since
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running gridpulse jobs")
    root = tempfile.mkdtemp(prefix="gridpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else ever writes there."""
    return f"{shared_root(spark)}/gridpulse/{job}/{uuid.uuid4().hex}"
