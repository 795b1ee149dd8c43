"""Session settings the jobs rely on.

The library never sets a master.  Jobs call :func:`prepare` once; it pins the
session time zone to UTC (calendar days and hours in every report are UTC) and
turns on adaptive execution so shuffle partitions are coalesced and skewed
join partitions split at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps written as INT64 micros carry min/max statistics, so day and
    # hour ranges skip row groups of the published tables.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming de-duplication and aggregation state lives in RocksDB on local
    # disk instead of the executor heap, and is snapshotted to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def prepare(spark: SparkSession) -> SparkSession:
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``; streaming jobs keep their state and
    offsets below it, and long lineages are cut with ``checkpoint()`` into it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
