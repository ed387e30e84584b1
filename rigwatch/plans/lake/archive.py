"""Keep the lake small by moving old events to an archive, without losing any history."""

from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import TODAY, WEEK_DAYS
from rigwatch.functions.times import DAY
from rigwatch.operators.joins import union_tables
from rigwatch.registry import job
from rigwatch.schema import EVENT_DATE
from rigwatch.sources.catalog import Schema
from rigwatch.sources.dataset import fleet_events, landed_events
from rigwatch.sources.lake import LOAD_ID, LakeLoads
from rigwatch.workspace import get_shared_folder, make_unique_name


def archive_events(
    lake: LakeLoads, archive: LakeLoads, today: date, days: int = WEEK_DAYS
) -> None:
    """Move events dated before ``today - days`` to the archive. Events with null or future dates stay in the lake.

    Each partition is copied and registered in the archive before it is dropped from the lake. It keeps
    its date and load id, so an interrupted run is safe to retry and late events are appended to dates
    already archived. Dropping a partition deletes no files; ``Schema.superseded`` lists what can be deleted.
    """
    spark = lake.schema.spark
    cutoff_date = today - days * DAY
    expired = {
        name for name, day in _get_partition_dates(lake).items() if day < cutoff_date
    }
    archived = _get_partition_dates(archive) if archive.exists() else {}
    archive.add_partitions(
        lake.read_dated(spark).where(_is_in_partitions(expired - set(archived)))
    )
    lake.schema.drop_partitions(
        lake.table, expired & set(_get_partition_dates(archive))
    )


def read_event_history(lake: LakeLoads, archive: LakeLoads) -> DataFrame:
    """Read lake and archive events with their ``event_date``, without double-counting partitions being moved."""
    spark = lake.schema.spark
    events = lake.read_dated(spark)
    in_lake = _is_in_partitions(set(_get_partition_dates(lake)))
    return (
        events.unionByName(archive.read_dated(spark).where(~in_lake))
        if archive.exists()
        else events
    ).drop(LOAD_ID)


def _get_partition_dates(store: LakeLoads) -> dict[str, date]:
    """Map partition names to dates, skipping undated partitions. Reads only catalog metadata."""
    partition_date = F.regexp_extract("partition", f"{EVENT_DATE}=([^/]+)", 1).try_cast(
        "date"
    )
    return dict(
        store.schema.partitions(store.table)
        .select("partition", partition_date)
        .dropna()
        .collect()
    )


def _is_in_partitions(partitions: set[str]) -> Column:
    partition_name = F.concat(
        F.lit(f"{EVENT_DATE}="), EVENT_DATE, F.lit(f"/{LOAD_ID}="), LOAD_ID
    )
    return partition_name.isin(sorted(map(unquote, partitions)))


def _summarise_events(events: DataFrame, count_col: str) -> DataFrame:
    aggregates = (
        F.count("*").alias(count_col),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return events.groupBy(EVENT_DATE, "event_type").agg(*aggregates)


@job
def archive_old_events(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = WEEK_DAYS
) -> DataFrame:
    """Archive a copy of the lake, append landed events, archive for the next day, and report row counts per store.

    The next day's run is executed twice and must be idempotent.
    """
    schema = Schema(spark, make_unique_name("archiving"), get_shared_folder(spark))
    lake = LakeLoads(schema, "lake")
    archive = LakeLoads(schema, "archive")
    lake.append(fleet_events(spark, data_dir))
    archive_events(lake, archive, today, days)
    archived_in_first_run = _is_in_partitions(set(_get_partition_dates(archive)))

    lake.append(landed_events(spark, data_dir))
    for _ in range(2):
        archive_events(lake, archive, today + DAY, days)

    datasets = {
        "archived_first": archive.read_dated(spark).where(archived_in_first_run),
        "archive_rows": archive.read_dated(spark),
        "lake_rows": lake.read_dated(spark),
    }
    grouped = union_tables(
        *(_summarise_events(events, name) for name, events in datasets.items())
    ).groupBy(EVENT_DATE, "event_type")
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in datasets)
    return grouped.agg(
        *totals, F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
