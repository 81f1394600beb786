"""Spark session defaults and the shared folder that jobs write into."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins and aggregates from the
# shuffle sizes it observes at run time: it converts a sort-merge join into a
# broadcast join only when the measured side is under
# spark.sql.adaptive.autoBroadcastJoinThreshold, splits skewed join partitions
# and coalesces small ones.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cartograph",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, models and streaming checkpoints below it, so they
    survive the loss of any executor.  Raises if the cluster names none.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared root for one run of ``job``."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_root(spark)}/cartograph/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str | None:
    """The local file system path of ``path`` if it is one, else None."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        return None
    return os.path.abspath(path)
