"""Spark session defaults and the shared work folder for staged tables."""

from __future__ import annotations

import getpass
import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC day boundaries, adaptive execution with
#: skew-join splitting, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "shelfcast",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB of the largest shuffle.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _user() -> str:
    try:
        return getpass.getuser()
    except (KeyError, OSError):
        return str(os.getuid()) if hasattr(os, "getuid") else "user"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local session without one gets a folder
    of its own, under the system temporary folder, shared by later local
    runs of the same user so staged tables are reused; a cluster session
    without a shared folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured or current:
        if not current:
            sc.setCheckpointDir(configured)
        # Spark checkpoints into a new folder for each session; staged tables stay beside it
        return (configured or current.rstrip("/").rpartition("/")[0]).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running staged jobs on a cluster"
        )
    folder = os.path.join(tempfile.gettempdir(), f"shelfcast-local-{_user()}")
    os.makedirs(folder, exist_ok=True)
    sc.setCheckpointDir(folder + "/checkpoints")
    return folder


def work_root(spark: SparkSession) -> str:
    """Folder under the checkpoint root where jobs stage tables and models."""
    root = spark.conf.get("shelfcast.work.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/shelfcast"
