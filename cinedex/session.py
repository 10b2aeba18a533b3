"""Spark session settings and the shared work folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.cinedex.workDir"


def session_builder(app_name: str = "cinedex", master: str | None = None) -> SparkSession.Builder:
    """A builder with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew handling splits oversized join partitions.  Session time is UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs write their tables to.

    Taken from ``spark.cinedex.workDir`` when set, else from the session's
    checkpoint folder, which a cluster places on shared storage.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir or spark.cinedex.workDir on the session"
            )
        # A single-machine session: its own new folder is shared by all tasks.
        folder = tempfile.mkdtemp(prefix="cinedex-")
        spark.conf.set(WORK_DIR_CONF, folder)
        return folder
    return os.path.join(checkpoint, "cinedex")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder, unique to this run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the work folder and read back, for results that are used several times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets one under the work folder if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(work_dir(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True iff ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
