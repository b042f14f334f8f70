"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "tradepost") -> SparkSession:
    """A session for tests and local runs.

    Clusters should bring their own session; the settings that matter for the
    queries here are AQE (skew joins, partition coalescing), UTC session time
    and the Spark UI being off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that value is used as is.
    Only a local session without it (local runs and tests) gets a fresh
    local folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        # Executors cannot read a folder on one machine's local disk.
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, object store) for cluster runs")
    folder = tempfile.mkdtemp(prefix="tradepost-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_dir(spark), name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint folder and read back.

    For results that a later step joins again: a checkpoint keeps the size that
    Spark estimated for it, and a join's estimate is the product of both sides.
    Its digits double with every step until they fill the driver's memory; a
    table read from files has the size of its files.  A checkpoint also keeps
    its partitions, and a union adds up those of all its parts, so that small
    tables end in a thousand tasks; files are read in as few tasks as they fill.
    """
    path = f"{scratch_path(df.sparkSession, name)}/run-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
