"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Times are UTC instants; Parquet timestamps are
# written as INT64 micros so that per-file min/max statistics can skip files.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library depends on (idempotent).

    Listing a partitioned table's folders runs as a Spark job once there are
    many of them; it is capped at the cluster's parallelism so a table with
    thousands of date folders is listed by that many tasks, not one per folder.
    """
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    cores = str(spark.sparkContext.defaultParallelism)
    if spark.conf.get(listing, None) != cores:
        spark.conf.set(listing, cores)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Every table, ledger and checkpoint that a job writes for itself lives
    below this folder, so that executors on any host can reach it and a lost
    executor never takes state with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an HDFS or object-store path)"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"
