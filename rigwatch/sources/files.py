"""File listing and streaming helpers. Paths are resolved with the Hadoop FileSystem API, so any Spark path works."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob, sorted by modification time, oldest first."""
    file_system, glob = get_fs_and_path(spark, pattern)
    statuses = sorted(
        file_system.globStatus(glob) or [],
        key=lambda status: status.getModificationTime(),
    )
    return [status.getPath().toString() for status in statuses]


def has_top_level_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds data files directly. False if it uses subdirectories, is empty or is missing."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if not entry.getPath().getName().startswith(("_", ".")):
            return entry.isFile()
    return False


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at a path recursively, reading each exactly once.

    ``maxFileAge`` is raised because by default Spark skips new files with a modification time over a week old.
    """
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if file_system.isFile(hadoop_path):
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)
