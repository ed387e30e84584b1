"""Staging views that each filter to one event type and select its columns. No data cleaning is applied."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.times import DAY, is_between_dates, to_micros, is_since_days_ago
from rigwatch.plans.warehouse.names import EXTERNAL_RAW_TABLE, MART_SCHEMA, RAW_SCHEMA
from rigwatch.registry import job
from rigwatch.schema import BUILD, EVENT_DATE, EVENT_SCHEMA, TEST_RUN
from rigwatch.sources.catalog import PartitionSpec, Schema
from rigwatch.sources.dataset import get_event_lake
from rigwatch.sources.lake import Lake, LakeFolder, with_event_date

# Catalog views are stored as SQL text, so the UTC date is defined here as a SQL expression.
_MIDNIGHT = f"unix_micros(timestamp) - pmod(unix_micros(timestamp), {to_micros(DAY)})"
_UTC_DATE = f"date_from_unix_date(int(({_MIDNIGHT}) div {to_micros(DAY)}))"


@dataclass(frozen=True)
class StagingView:
    """A projection of one event type that includes ``<prefix>_ts`` and ``<prefix>_date`` columns.

    Date predicates filter on both: the date enables partition pruning, and the timestamp enables
    row group skipping in unpartitioned files.
    """

    name: str
    event_type: str
    prefix: str
    columns: tuple[str, ...]

    def rows(self, events: DataFrame) -> DataFrame:
        """Apply the view's filter and projection to ``events``."""
        return (
            with_event_date(events)
            .where(F.col("event_type") == self.event_type)
            .selectExpr(*self.columns)
        )

    def since(self, today: date, days: int) -> Column:
        """Return a predicate for rows dated ``today - days`` or later, including future dates."""
        return is_since_days_ago(f"{self.prefix}_ts", today, days) & (
            F.col(f"{self.prefix}_date") >= today - days * DAY
        )

    def between(self, start_date: date, end_date: date) -> Column:
        """Return a predicate for rows dated from ``start_date`` to ``end_date``, inclusive."""
        return is_between_dates(f"{self.prefix}_ts", start_date, end_date) & F.col(
            f"{self.prefix}_date"
        ).between(start_date, end_date)

    def publish(self, schema: Schema, raw_table: str) -> DataFrame:
        """Create or replace the catalog view over ``raw_table`` and return it as a DataFrame."""
        if EVENT_DATE not in schema.spark.table(raw_table).columns:
            raw_table = f"(SELECT *, {_UTC_DATE} AS {EVENT_DATE} FROM {raw_table})"
        query = f"SELECT {', '.join(self.columns)} FROM {raw_table} WHERE event_type = '{self.event_type}'"
        return schema.replace_view(self.name, query)


BUILDS = StagingView(
    "stg_build_events",
    BUILD,
    "build",
    (
        "event_id",
        "timestamp AS build_ts",
        f"{EVENT_DATE} AS build_date",
        "platform",
        "hardware",
        "branch",
        "commit_sha",
        "duration_seconds",
        "queue_seconds",
        "success",
        "signing_ok",
    ),
)
RUNS = StagingView(
    "stg_test_events",
    TEST_RUN,
    "test",
    (
        "event_id",
        "build_event_id",
        "timestamp AS test_ts",
        f"{EVENT_DATE} AS test_date",
        "platform",
        "hardware",
        "suite",
        "duration_seconds",
        "passed",
        "flaky",
        "crash_on_test",
    ),
)


def read_staged_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the build events from the lake in ``data_dir``."""
    return BUILDS.rows(get_event_lake(data_dir).read_dated(spark))


def read_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test run events from the lake in ``data_dir``."""
    return RUNS.rows(get_event_lake(data_dir).read_dated(spark))


def register_external_table(lake: Lake, raw_schema: Schema) -> str:
    """Expose a lake as a raw table without copying data, and return the qualified table name."""
    if not isinstance(lake, LakeFolder):
        raw_schema.spark.catalog.refreshTable(lake.name)
        return lake.name
    if lake.is_flat(raw_schema.spark):
        raw_schema.attach_table(EXTERNAL_RAW_TABLE, lake.path, EVENT_SCHEMA)
    else:
        raw_schema.attach_table(
            EXTERNAL_RAW_TABLE,
            lake.path,
            lake.read_dated(raw_schema.spark).schema,
            PartitionSpec(EVENT_DATE),
        )
    return raw_schema.qualified(EXTERNAL_RAW_TABLE)


@job
def stage_build_events(
    spark: SparkSession, data_dir: str, schema: str = MART_SCHEMA
) -> DataFrame:
    """Publish the view ``stg_build_events``, which the build mart reads."""
    return BUILDS.publish(
        Schema(spark, schema),
        register_external_table(get_event_lake(data_dir), Schema(spark, RAW_SCHEMA)),
    )


@job
def stage_test_events(
    spark: SparkSession, data_dir: str, schema: str = MART_SCHEMA
) -> DataFrame:
    """Publish the view ``stg_test_events``, which the test mart reads."""
    return RUNS.publish(
        Schema(spark, schema),
        register_external_table(get_event_lake(data_dir), Schema(spark, RAW_SCHEMA)),
    )
