"""The append-only event lake: a Parquet directory, a catalog table of any format, or a table partitioned by load.

Every implementation returns the same 16 event columns. ``read_dated`` adds ``event_date``; if the
lake is partitioned by date, filtering on that column prunes partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rigwatch.functions.times import utc_date
from rigwatch.schema import EVENT_COLUMNS, EVENT_DATE, EVENT_SCHEMA
from rigwatch.session import TIMESTAMP_PUSHDOWN_SETTINGS, configured
from rigwatch.sources.catalog import PartitionSpec, Schema
from rigwatch.sources.files import has_top_level_files
from rigwatch.workspace import make_unique_name

LOAD_ID = "load_id"

# The streaming DataFrame to write to a lake, and a function that starts the query from its writer.
LakeSink = tuple[DataFrame, Callable[[DataStreamWriter], StreamingQuery]]


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC date as ``event_date``. An existing column is reused so that filters on it can prune partitions."""
    event_date = (
        F.col(EVENT_DATE).cast("date")
        if EVENT_DATE in events.columns
        else utc_date("timestamp")
    )
    return events.withColumn(EVENT_DATE, event_date)


class Lake(ABC):
    """Common interface for event lake implementations."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed events."""
        return self.read_dated(spark).select(*EVENT_COLUMNS)

    @abstractmethod
    def read_dated(self, spark: SparkSession) -> DataFrame:
        """Read all committed events, including the ``event_date`` column."""

    @abstractmethod
    def is_flat(self, spark: SparkSession) -> bool:
        """Return True if the lake is not partitioned by date."""

    @abstractmethod
    def sink(self, events: DataFrame) -> LakeSink:
        """Return a streaming sink that appends the events exactly once."""


@dataclass(frozen=True)
class LakeFolder(Lake):
    """A Parquet directory partitioned by date. Write to it with either a single stream or batch appends, not both.

    An unpartitioned lake stays that way until compaction converts it, because Spark cannot read mixed layouts.
    """

    path: str

    def read_dated(self, spark: SparkSession) -> DataFrame:
        return with_event_date(spark.read.schema(EVENT_SCHEMA).parquet(self.path))

    def is_flat(self, spark: SparkSession) -> bool:
        return has_top_level_files(spark, self.path)

    def append(self, events: DataFrame) -> None:
        """Append a batch of events as new files."""
        df, partition_cols = self._arranged(events)
        output_df = df.hint("rebalance", *partition_cols) if partition_cols else df
        with configured(events.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
            output_df.write.mode("append").partitionBy(partition_cols).parquet(
                self.path
            )

    def sink(self, events: DataFrame) -> LakeSink:
        df, partition_cols = self._arranged(events)
        return df, lambda writer: writer.format("parquet").partitionBy(
            partition_cols
        ).start(self.path)

    def _arranged(self, events: DataFrame) -> tuple[DataFrame, list[str]]:
        return (
            (events, [])
            if self.is_flat(events.sparkSession)
            else (with_event_date(events), [EVENT_DATE])
        )


@dataclass(frozen=True)
class LakeTable(Lake):
    """A catalog table, created if it is missing. Formats such as ``iceberg`` need their own package and settings."""

    name: str
    table_format: str = "parquet"
    location: str | None = None

    def read_dated(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.name)
        return with_event_date(spark.table(self.name))

    def is_flat(self, spark: SparkSession) -> bool:
        return EVENT_DATE not in spark.table(self.name).columns

    def sink(self, events: DataFrame) -> LakeSink:
        options = {"path": self.location} if self.location else {}
        return events, lambda writer: writer.options(**options).format(
            self.table_format
        ).toTable(self.name)


@dataclass(frozen=True)
class LakeLoads(Lake):
    """A catalog table partitioned by date and load ID. Partitions are immutable, so they can be archived."""

    schema: Schema
    table: str

    @property
    def name(self) -> str:
        return self.schema.qualified(self.table)

    def read_dated(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def is_flat(self, spark: SparkSession) -> bool:
        return False

    def exists(self) -> bool:
        """Return whether the table exists. It is created by the first append."""
        return self.schema.spark.catalog.tableExists(self.name)

    def append(self, events: DataFrame, load: str | None = None) -> None:
        """Append a batch of events. Retrying with the same ``load`` ID adds only the missing partitions."""
        self.add_partitions(
            with_event_date(events).withColumn(
                LOAD_ID, F.lit(load or make_unique_name("load"))
            )
        )

    def add_partitions(self, df: DataFrame) -> None:
        """Add partitions from rows that already have a date and load ID, creating the table if it is missing."""
        if self.exists():
            self.schema.add_partitions(self.table, df)
        else:
            self.schema.replace_table(
                self.table, df, PartitionSpec(EVENT_DATE, LOAD_ID)
            )

    def sink(self, events: DataFrame) -> LakeSink:
        def append_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.append(batch, f"{query_id}_{batch_id}")

        return events, lambda writer: writer.foreachBatch(append_batch).start()
