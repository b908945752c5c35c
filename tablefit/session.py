"""Session helpers: settings the jobs rely on, shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. Timestamps are read and bucketed in UTC; adaptive
# execution re-plans joins at run time (broadcast when a side proves small,
# split skewed partitions otherwise).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime options the jobs rely on."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (one machine), a fresh
    scratch folder is used instead; on a cluster there is no such fallback.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablefit-"))
        return sc.getCheckpointDir().rstrip("/")
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder.

    Outputs, stream checkpoints and intermediate tables of a run live here, so
    every executor (and a restarted driver) sees the same files.
    """
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep tables or stream state "
            "need a folder shared by the whole cluster"
        )
    return f"{root}/tablefit/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so later stages neither recompute nor re-plan its history.

    The rows are written once as a Parquet table in the shared checkpoint
    folder and read back: the plan restarts from files every executor can
    read, which survives executor loss, and later scans prune columns and
    filters like any table. Without a shared folder the rows are persisted
    to memory and disk instead (rebuilt from lineage if lost).
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if root is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{root}/tablefit/stages/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote earlier in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """``cut_lineage`` for a table that is needed only inside the block; its files are removed at the end."""
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        kept = cut_lineage(df)
        yield kept
        kept.unpersist()
        return
    path = work_dir(spark, "temporary")
    df.write.mode("error").parquet(path)
    yield spark.read.parquet(path)
    remove_folder(spark, path)
