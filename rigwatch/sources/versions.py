"""Versioned Parquet tables that a stream can update safely, with one version per micro-batch.

Each write goes to its own directory, ``<path>/<version>_<attempt>``, and is committed once Spark
writes the ``_SUCCESS`` marker. Partial writes are never read, and a batch replayed after a crash
supersedes its earlier attempt, so each batch takes effect exactly once.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rigwatch.functions.times import HOUR, utc_now
from rigwatch.sources import files
from rigwatch.workspace import make_unique_name

# Number of batches merged at each compaction level. The span is capped so compaction never stalls a stream for long.
_COMPACTION_SPANS = (512, 64, 8)


class _VersionedFolder:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._complete_versions())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self._complete_versions(), default=-1) + 1

    def _write(self, df: DataFrame, version: int | str) -> str:
        folder = f"{self.path}/{make_unique_name(str(version))}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return folder

    def _complete_versions(self, before: int | None = None) -> dict[int, str]:
        """Map each version to the directory of its latest committed attempt."""
        markers = files.glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        folders = (marker.removesuffix("/_SUCCESS") for marker in markers)
        latest_attempts = {
            int(basename(folder).partition("_")[0]): folder for folder in folders
        }
        return {
            version: folder
            for version, folder in latest_attempts.items()
            if before is None or version < before
        }

    def _empty(self) -> DataFrame:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*columns).limit(0)


class Snapshot(_VersionedFolder):
    """A table that is fully replaced on each write. Readers see the latest committed version.

    An instance deletes only versions it wrote itself, retaining the last ``keep`` for slow readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, keep: int = 20
    ):
        super().__init__(spark, path, schema)
        self._keep = keep
        self._written: deque[str] = deque()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, below ``before`` if given. Return an empty DataFrame if there is none."""
        folders = self._complete_versions(before)
        return (
            self.spark.read.schema(self.schema).parquet(folders[max(folders)])
            if folders
            else self._empty()
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write a version, defaulting to the next one. ``df`` may be derived from an earlier version."""
        if version is None:
            version = self.next_version()
        self._written.append(self._write(df.select(*self.schema.names), version))
        if len(self._written) > self._keep:
            file_system, expired_path = files.get_fs_and_path(
                self.spark, self._written.popleft()
            )
            file_system.delete(expired_path, True)


class BatchLog(_VersionedFolder):
    """A table that appends one version per micro-batch.

    With ``keys``, writes are upserts: keys must be unique within a batch, and later rows replace earlier ones.

    Every eighth batch compacts preceding batches into its own directory, ``<version>_<first>_<attempt>``,
    so a read opens at most 21 directories plus one per 512 batches. An instance deletes only superseded
    directories it wrote itself, after a ``grace`` period that lets in-flight reads finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        grace: timedelta = HOUR,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self._grace = grace
        # Maps each directory written by this instance to when it was first found unused, or None until then.
        self._written: dict[str, datetime | None] = {}

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Can be passed directly to ``foreachBatch``."""
        batch = df.select(
            *self.schema.names, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        first_batch_id = (
            batch_id
            + 1
            - next(
                (span for span in _COMPACTION_SPANS if (batch_id + 1) % span == 0), 1
            )
        )
        if first_batch_id == batch_id:
            self._written[self._write(batch, batch_id)] = None
            return
        current_folders = self._current_folders(before=batch_id)
        self._remove_own(keep=current_folders.values())
        if folders_to_compact := [
            folder
            for version, folder in current_folders.items()
            if version >= first_batch_id
        ]:
            batch = self._newest(batch.union(self._stored(folders_to_compact))).hint(
                "rebalance"
            )
        self._written[self._write(batch, f"{batch_id}_{first_batch_id}")] = None

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, below ``before`` if given. With ``keys``, return the latest row per key."""
        folders = list(self._current_folders(before).values())
        if not folders:
            return self._empty()
        df = self._stored(folders)
        return (self._newest(df) if len(folders) > 1 else df).select(*self.schema.names)

    def _current_folders(self, before: int | None) -> dict[int, str]:
        """Map each committed version not superseded by a later compaction to its directory."""
        current_folders, compacted_from = {}, None
        for version, folder in sorted(
            self._complete_versions(before).items(), reverse=True
        ):
            if compacted_from is None or version < compacted_from:
                current_folders[version], compacted_from = folder, int(
                    basename(folder).split("_")[-2]
                )
        return current_folders

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema, StructField("batch_id", LongType())])
        ).parquet(*folders)

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        values = F.struct(*(name for name in df.columns if name not in self.keys))
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(values, "batch_id").alias("newest"))
            .select(*self.keys, "newest.*")
        )

    def _remove_own(self, keep: Iterable[str]) -> None:
        retained_names = set(map(basename, keep))
        now = utc_now()
        for folder in [
            folder for folder in self._written if basename(folder) not in retained_names
        ]:
            unused_since = self._written[folder] = self._written[folder] or now
            if now - unused_since >= self._grace:
                file_system, expired_path = files.get_fs_and_path(self.spark, folder)
                file_system.delete(expired_path, True)
                del self._written[folder]
