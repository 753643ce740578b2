"""Session settings the engine relies on, and where it may write scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every engine job needs:
# - rule SQL is user text written for Spark's lenient arithmetic: division by
#   zero gives null instead of failing the whole job;
# - broker JSON may repeat an object key; the last value wins, as in most JSON
#   readers;
# - all times are UTC;
# - shuffle files go at the end of each query, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ENGINE_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    FREE_SHUFFLES: "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's SQL settings to a session and return it."""
    for key, value in ENGINE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared "
            "folder; the engine writes its tables and checkpoints there"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that `work_dir` gave in this run."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
