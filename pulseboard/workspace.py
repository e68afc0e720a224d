"""Folders for written tables and stream checkpoints.

Everything a job writes for its own use goes below the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh folder of its own; on a cluster the setting is
required, never a machine-local folder.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Options for Parquet tables that hold events: about 40 % smaller than with Spark's default codec.
COMPACT = {"compression": "zstd"}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared root (created by the first write)."""
    return f"{shared_root(spark)}/pulseboard/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage in a way that survives lost executors, and lets Spark drop
    the shuffle files of the finished write at once, so a job of many steps
    needs the disk of its largest step only.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
