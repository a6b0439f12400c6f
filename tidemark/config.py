"""Session settings and the shared work folder of the jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    It is ``spark.checkpoint.dir`` when set, else the checkpoint folder set on
    the SparkContext. Only a local-mode session with neither gets a fresh
    private folder of its own; on a cluster the setting is required, because
    a machine-local folder is not visible to every executor.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if path:
        return path
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster; jobs "
            "write their checkpoints and intermediate tables there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder for one run of a writing job under the shared folder."""
    return os.path.join(shared_dir(spark), kind, uuid.uuid4().hex)


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Settings every tidemark session should carry.

    UTC session time keeps hour and day buckets aligned; adaptive execution
    coalesces small shuffles and splits skewed join partitions; duplicate JSON
    keys keep the last value, as JSON decoders usually do.
    """
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
    )
