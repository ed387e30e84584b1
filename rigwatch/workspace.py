"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Glob matching the suffix that make_unique_name appends.
UNIQUE_SUFFIX_GLOB = "[0-9a-f]" * 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rigwatch-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{sc.applicationId}"


def make_unique_name(prefix: str) -> str:
    """Return a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage without creating the directory."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage, preserving partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def saved(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage by writing it to Parquet and reading it back.

    Prefer this for iterative joins: Spark sees the table's actual size, whereas a checkpoint inherits
    a size estimate that multiplies with every join.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, "saved")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
