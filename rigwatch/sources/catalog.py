"""Warehouse tables and views in Spark's catalog."""

import json
import threading
from collections import defaultdict, deque
from collections.abc import Collection
from dataclasses import dataclass
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rigwatch.session import TIMESTAMP_PUSHDOWN_SETTINGS, configured
from rigwatch.sources.files import qualify_path, get_fs_and_path, glob_paths
from rigwatch.workspace import UNIQUE_SUFFIX_GLOB, get_shared_folder, make_unique_name

ROOT_SETTING = "spark.rigwatch.warehouse.root"
COPIES_SETTING = "spark.rigwatch.warehouse.keepCopies"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Serializes multi-statement catalog changes so that jobs on other threads cannot interleave with them.
_catalog_lock = threading.RLock()

# Full copies of each table written by this process, oldest first. Only these directories are ever deleted.
_owned_copies: dict[str, deque[str]] = defaultdict(deque)


@dataclass(init=False)
class PartitionSpec:
    """Hive-style partitioning, with one independently replaceable directory per combination of column values.

    Writes rebalance the data, so a small partition gets one file and a large one is split across
    tasks. Set ``clustered`` to skip the shuffle if the data is already clustered by these columns.
    """

    columns: tuple[str, ...]

    def __init__(self, *columns: str, clustered: bool = False):
        self.columns = columns
        self.clustered = clustered

    def clause(self) -> str:
        """Return the ``PARTITIONED BY`` clause for ``CREATE TABLE``."""
        return f"PARTITIONED BY ({', '.join(map(_quote_identifier, self.columns))})"

    def below(self, base_path: str) -> str:
        """Return a glob pattern matching the partition directories under ``base_path``."""
        return base_path + "/*=*" * len(self.columns)

    def naming(self, partition_path: str) -> str:
        """Convert a partition path to a ``PARTITION`` clause for ``ALTER TABLE``."""
        values = (
            unquote(segment.partition("=")[2])
            for segment in partition_path.split("/")[-len(self.columns) :]
        )
        literals = (
            "NULL" if value == _NULL_PARTITION else _quote_literal(value)
            for value in values
        )
        return f"PARTITION ({', '.join(f'{_quote_identifier(name)} = {literal}' for name, literal in zip(self.columns, literals))})"


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on a column, so that joins on that column avoid shuffling the table."""

    column: str
    count: int

    def clause(self) -> str:
        """Return the ``CLUSTERED BY`` clause for ``CREATE TABLE``."""
        return (
            f"CLUSTERED BY ({_quote_identifier(self.column)}) INTO {self.count} BUCKETS"
        )


TableLayout = PartitionSpec | BucketSpec | None


def get_warehouse_root(spark: SparkSession) -> str:
    """Where lasting tables lie: the root setting, or else ``spark.sql.warehouse.dir``.

    Spark's default for the latter is a folder on one machine, so without either the shared folder is used.
    """
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    is_default = (
        warehouse_dir.startswith("file:")
        and basename(warehouse_dir) == "spark-warehouse"
    )
    return spark.conf.get(ROOT_SETTING, None) or (
        get_shared_folder(spark) if is_default else warehouse_dir
    )


@dataclass(frozen=True)
class Schema:
    """A catalog schema whose tables are stored under ``root``, which defaults to :func:`get_warehouse_root`.

    A table or partition is replaced by writing a new directory and then pointing the catalog at it.
    A failed write leaves the table unchanged, a table can be rebuilt from itself, and active readers
    keep their files. ``COPIES_SETTING``, if set, limits how many of its own table copies a process
    retains. Copies written by earlier processes are never deleted; :meth:`superseded` lists them.
    """

    spark: SparkSession
    name: str
    root: str | None = None

    def create(self) -> None:
        """Create the schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)} {self._location(self._folder())}"
        )

    def qualified(self, table: str) -> str:
        """Return the schema-qualified table name, quoted for use in SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.spark.table(self.qualified(table))

    def layout(self, table: str) -> TableLayout:
        """Return the table's partition or bucket spec, or None if it has neither."""
        details = self._details(table)
        if details.get("partition_columns"):
            return PartitionSpec(*details["partition_columns"])
        if details.get("bucket_columns"):
            return BucketSpec(details["bucket_columns"][0], details["num_buckets"])
        return None

    def attach_table(
        self,
        table: str,
        path: str,
        table_schema: StructType,
        layout: TableLayout = None,
    ) -> DataFrame:
        """Register the Parquet files at ``path`` as an external table without copying them, and return the table."""
        with _catalog_lock:
            self.create()
            if not isinstance(layout, PartitionSpec) and self._differs_only_in_files(
                table, table_schema, layout
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(table)} SET {self._location(path)}"
                )
            else:
                self._declare(table, path, table_schema, layout)
            return self.read(table)

    def replace_table(
        self, table: str, df: DataFrame, layout: TableLayout = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from it."""
        path = self._write(table, df, layout)
        with _catalog_lock:
            table_df = self.attach_table(table, path, df.schema, layout)
            self._retire_own_copies(table, path)
        return table_df.select(*df.columns)

    def replace_partitions(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        qualified_name = self.qualified(table)
        layout = self.layout(table)
        if not isinstance(layout, PartitionSpec):
            raise ValueError(
                f"{qualified_name} cannot be replaced by partition, as it has none"
            )
        path = self._write(table, df.select(*self.read(table).columns), layout)
        with _catalog_lock:
            for partition_path in glob_paths(self.spark, layout.below(path)):
                partition, location = layout.naming(partition_path), self._location(
                    partition_path
                )
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partition} {location}"
                )
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} {partition} SET {location}"
                )
            return self.read(table).select(*df.columns)

    def partitions(self, table: str) -> DataFrame:
        """List a table's partitions in a ``partition`` column, formatted as ``column=value`` paths."""
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}")

    def add_partitions(self, table: str, df: DataFrame) -> None:
        """Add the partitions present in ``df``, skipping any that already exist in the table."""
        layout = self.layout(table)
        partition_paths = glob_paths(
            self.spark, layout.below(self._write(table, df, layout))
        )
        if partition_clauses := " ".join(
            f"{layout.naming(path)} {self._location(path)}" for path in partition_paths
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {partition_clauses}"
            )

    def drop_partitions(self, table: str, partition_names: Collection[str]) -> None:
        """Drop partitions from a table without deleting their files."""
        self._require_external(table)
        if partition_clauses := ", ".join(
            map(self.layout(table).naming, partition_names)
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {partition_clauses}"
            )

    def superseded(self, table: str, keep: int = 2) -> list[str]:
        """List the directories that a table no longer references, excluding those from its last ``keep`` writes."""
        layout = self.layout(table)
        active_paths = {
            self._details(table)["location"],
            *map(dirname, self.read(table).inputFiles()),
        }
        active_paths = {
            qualify_path(self.spark, unquote(path)) for path in active_paths
        }
        candidate_paths = glob_paths(
            self.spark, f"{self._folder()}/{table}_{UNIQUE_SUFFIX_GLOB}"
        )[: -keep or None]
        if isinstance(layout, PartitionSpec):
            candidate_paths = [
                partition_path
                for path in candidate_paths
                for partition_path in glob_paths(self.spark, layout.below(path))
            ]
        return [path for path in candidate_paths if path not in active_paths]

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a persistent view, visible to other sessions, and return it as a DataFrame."""
        with _catalog_lock:
            self.create()
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
            return self.read(view)

    def _declare(
        self, table: str, path: str, table_schema: StructType, layout: TableLayout
    ) -> None:
        qualified_name = self.qualified(table)
        if self.spark.catalog.tableExists(qualified_name):
            self._require_external(table)
        columns_ddl = ", ".join(
            f"{_quote_identifier(column.name)} {column.dataType.simpleString()}"
            for column in table_schema
        )
        layout_clause = layout.clause() if layout else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {layout_clause} {self._location(path)}"
        )
        # For a streaming sink directory, Spark discovers partitions from the sink's metadata log instead.
        if isinstance(layout, PartitionSpec) and self.layout(table):
            self.spark.catalog.recoverPartitions(qualified_name)

    def _retire_own_copies(self, table: str, latest_path: str) -> None:
        copies = _owned_copies[f"{self._folder()}/{table}"]
        keep = self.spark.conf.get(COPIES_SETTING, None)
        copies.append(latest_path)
        while keep and len(copies) > max(int(keep), 1):
            file_system, oldest_path = get_fs_and_path(self.spark, copies.popleft())
            file_system.delete(oldest_path, True)

    def _require_external(self, table: str) -> None:
        if self._details(table)["type"] != "EXTERNAL":
            raise ValueError(
                f"{self.qualified(table)} is not an external table, so a drop could delete its files"
            )

    def _write(self, table: str, df: DataFrame, layout: TableLayout) -> str:
        """Write ``df`` to a new directory and return its path."""
        path = f"{self._folder()}/{make_unique_name(table)}"
        with configured(self.spark, TIMESTAMP_PUSHDOWN_SETTINGS):
            match layout:
                case PartitionSpec(columns):
                    clustered_df = (
                        df if layout.clustered else df.hint("rebalance", *columns)
                    )
                    clustered_df.write.partitionBy(*columns).parquet(path)
                case BucketSpec(column, num_buckets):
                    # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps the files.
                    self.create()
                    staging_table = self.qualified(make_unique_name("staging"))
                    df.write.bucketBy(num_buckets, column).saveAsTable(
                        staging_table, format="parquet", path=path
                    )
                    self.spark.sql(f"DROP TABLE {staging_table}")
                case None:
                    df.write.parquet(path)
        return path

    def _folder(self) -> str:
        return qualify_path(
            self.spark, f"{self.root or get_warehouse_root(self.spark)}/{self.name}"
        )

    def _location(self, path: str) -> str:
        return f"LOCATION {_quote_literal(qualify_path(self.spark, path))}"

    def _details(self, table: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
            ).first()[0]
        )

    def _differs_only_in_files(
        self, table: str, table_schema: StructType, layout: TableLayout
    ) -> bool:
        """Check whether the existing table definition matches, so that an atomic ``SET LOCATION`` is enough."""
        return (
            self.spark.catalog.tableExists(self.qualified(table))
            and self._details(table).items()
            >= {"type": "EXTERNAL", "provider": "parquet"}.items()
            and self.layout(table) == layout
            and self.read(table).schema.simpleString() == table_schema.simpleString()
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
