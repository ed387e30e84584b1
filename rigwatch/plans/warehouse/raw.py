"""Full and incremental loads of the raw table, the warehouse's unmodified copy of the lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.times import utc_date
from rigwatch.plans.warehouse.names import RAW_SCHEMA, RAW_TABLE
from rigwatch.registry import job
from rigwatch.schema import EVENT_COLUMNS, EVENT_DATE, EVENT_SCHEMA
from rigwatch.sources.catalog import PartitionSpec, Schema
from rigwatch.sources.dataset import get_event_lake, fleet_events, landed_events
from rigwatch.sources.files import stream_parquet
from rigwatch.sources.lake import Lake, LakeFolder, LakeTable
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries, start_stream
from rigwatch.workspace import new_folder_path, make_unique_name

log = logging.getLogger(__name__)


def load_raw(lake: Lake, raw_schema: Schema) -> int:
    """Overwrite the raw table with the full lake, partitioned by date, and return the loaded row count."""
    events = lake.read_dated(raw_schema.spark).select(*EVENT_COLUMNS, EVENT_DATE)
    partition_spec = PartitionSpec(
        EVENT_DATE, clustered=not lake.is_flat(raw_schema.spark)
    )
    loaded_count = raw_schema.replace_table(RAW_TABLE, events, partition_spec).count()
    log.info("%s now holds %d rows", raw_schema.qualified(RAW_TABLE), loaded_count)
    return loaded_count


def sync_raw(
    spark: SparkSession, lake: LakeFolder, table: Lake, checkpoint_dir: str
) -> None:
    """Incrementally append unprocessed lake files to a raw table.

    The checkpoint tracks processed files and the table's commit log hides uncommitted batches, so
    an interrupted sync is safe to rerun.
    """
    await_queries(
        start_stream(
            *table.sink(stream_parquet(spark, lake.path, EVENT_SCHEMA)),
            checkpoint_dir,
            AVAILABLE_NOW,
        )
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null count, using a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("loaded_rows"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def compare_row_counts_by_date(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare row counts per date and event type between two snapshots of an event table."""
    combined = before_df.withColumn("is_after", F.lit(False)).unionByName(
        after_df.withColumn("is_after", F.lit(True))
    )
    rows_before = F.count_if(~F.col("is_after"))
    rows_after = F.count_if("is_after")
    return combined.groupBy(
        utc_date("timestamp").alias("event_date"), "event_type"
    ).agg(
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_added"),
        rows_after.alias("rows_after"),
    )


@job
def load_raw_table(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Load the lake into ``raw.fleet_events`` and describe the table's columns.

    The load runs twice by default to show that it is idempotent.
    """
    raw_schema = Schema(spark, RAW_SCHEMA)
    for _ in range(loads):
        load_raw(get_event_lake(data_dir), raw_schema)
    return describe_columns(raw_schema.read(RAW_TABLE).drop(EVENT_DATE))


@job
def sync_raw_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a raw table with the lake by loading only new files, and report the change in row counts.

    The landed events arrive after the first sync. The last sync is a no-op.
    """
    work_dir = new_folder_path(spark, "raw_sync")
    raw_schema = Schema(spark, RAW_SCHEMA)
    raw_schema.create()
    lake = LakeFolder(f"{work_dir}/lake")
    table = LakeTable(
        raw_schema.qualified(make_unique_name("synced_events")),
        location=f"{work_dir}/table",
    )
    checkpoint_dir = f"{work_dir}/checkpoint"

    lake.append(fleet_events(spark, data_dir))
    sync_raw(spark, lake, table, checkpoint_dir)
    before_df = table.read(spark)

    lake.append(landed_events(spark, data_dir))
    sync_raw(spark, lake, table, checkpoint_dir)
    sync_raw(spark, lake, table, checkpoint_dir)
    return compare_row_counts_by_date(before_df, table.read(spark))
