"""Session settings the jobs rely on, and where they keep their own files.

Jobs that store tables need a shared folder every executor can reach.
They use the cluster's ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution coalesces
# small shuffles, switches to broadcast when a side proves small at run
# time, and splits skewed join partitions. Folders are listed by a hundred tasks:
# Spark's default is up to ten thousand, which take longer to start than to list
# a table stored by race.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    LISTING_TASKS: "100",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder
    when it was set at run time). Raises when neither is set, because a
    machine-local default would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; the load jobs keep "
            "their tables and stream progress there")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one run of a job.

    What the job stores there is listed with the recommended number of tasks, unless the
    session has one of its own.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, RECOMMENDED_CONF[LISTING_TASKS])
    return f"{checkpoint_root(spark)}/pitwall/{label}-{uuid.uuid4().hex[:12]}"
