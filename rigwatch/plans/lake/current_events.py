"""Deduplicate and upsert events into tables with one current row per event id.

Producers resend events, sometimes with corrections. The current row for an id is the one with the latest
timestamp. Ties are broken by the greatest values in the other columns, so the result is independent of input order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators.joins import union_tables
from rigwatch.registry import job
from rigwatch.schema import EVENT_COLUMNS
from rigwatch.session import get_fixed_partition_count
from rigwatch.sources.catalog import BucketSpec, Schema
from rigwatch.sources.dataset import fleet_events, landed_events

CLEAN_SCHEMA = "clean"
DEDUPED_TABLE = "deduped_events"
CURRENT_TABLE = "current_events"


def get_current_rows(events: DataFrame) -> DataFrame:
    """Return the current row for each event id, dropping events with a null id."""
    return (
        _get_current_versions(events)
        .select("event_id", "version.*")
        .select(*EVENT_COLUMNS)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the current row for each event id, with counts of its ``copies`` and distinct ``versions``."""
    distinct_rows = (
        events.where(F.isnotnull("event_id")).groupBy(*EVENT_COLUMNS).count()
    )
    deduplicated = distinct_rows.groupBy("event_id").agg(
        F.max(_version_struct()).alias("version"),
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
    )
    return deduplicated.select("*", "version.*").select(
        *EVENT_COLUMNS, "copies", "versions"
    )


def merge_changes(base: DataFrame, changes: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``changes`` and return the rows that differ from ``base``, each with its ``action``.

    An incoming row replaces the current one if it differs and is not older, so the merge is
    idempotent with respect to event data.
    """
    incoming = updates.where(F.isnotnull("event_id")).select(
        "event_id", _version_struct().alias("offered")
    )
    candidates = (
        union_tables(
            incoming, changes.select("event_id", _version_struct().alias("changed"))
        )
        .groupBy("event_id")
        .agg(F.max("offered").alias("offered"), F.max("changed").alias("changed"))
        .join(
            base.select("event_id", _version_struct().alias("based")),
            "event_id",
            "left",
        )
        .withColumn("stored", F.coalesce("changed", "based"))
    )
    is_not_older = F.isnull("stored.timestamp") | (
        F.col("offered.timestamp") >= F.col("stored.timestamp")
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(is_not_older & (F.col("offered") != F.col("stored")), "updated")
        .otherwise("kept")
    )
    return (
        candidates.withColumn("action", action)
        .withColumn(
            "version",
            F.when(F.col("action") == "kept", F.col("changed")).otherwise(
                F.col("offered")
            ),
        )
        .where(F.isnotnull("version"))
        .select("event_id", "version.*", "action")
        .select(*EVENT_COLUMNS, "action")
    )


def write_current(target: Schema, table: str, events: DataFrame) -> DataFrame:
    """Publish the current rows as ``table``, a merge-on-read view over a large base and a small changes table.

    The base is bucketed by event id, so a merge shuffles only incoming rows and writes only the changes.
    """
    _replace_base_table(target, table, get_current_rows(events))
    base_table, changes_table = (
        target.qualified(f"{table}_{suffix}") for suffix in ("base", "changes")
    )
    unchanged_sql = f"SELECT {', '.join(EVENT_COLUMNS)}, 'kept' AS action FROM {base_table} ANTI JOIN {changes_table} USING (event_id)"
    return target.replace_view(
        table, f"{unchanged_sql} UNION ALL SELECT * FROM {changes_table}"
    )


def upsert_events(
    target: Schema, table: str, updates: DataFrame, compaction_ratio: float = 0.25
) -> DataFrame:
    """Upsert ``updates`` into a table of current rows. On failure, the table's events are unchanged.

    If the changes table exceeds ``compaction_ratio`` of the base row count, it is first compacted into
    the base. If it is empty, the size check is skipped and the base is read only for the merge itself.
    """
    base_table = f"{table}_base"
    changes_table = f"{table}_changes"
    existing_changes = target.read(changes_table)
    if (
        not existing_changes.isEmpty()
        and existing_changes.count()
        > compaction_ratio * target.read(base_table).count()
    ):
        _replace_base_table(target, table, target.read(table).select(*EVENT_COLUMNS))
    target.replace_table(
        changes_table,
        merge_changes(target.read(base_table), target.read(changes_table), updates),
    )
    return target.read(table)


def _replace_base_table(target: Schema, table: str, events: DataFrame) -> None:
    bucket_spec = BucketSpec("event_id", get_fixed_partition_count(target.spark))
    base = target.replace_table(
        f"{table}_base",
        events.repartition(bucket_spec.count, bucket_spec.column),
        bucket_spec,
    )
    target.replace_table(
        f"{table}_changes", base.limit(0).withColumn("action", F.lit("kept"))
    )


def _version_struct() -> Column:
    """Build a struct that orders an event's versions by timestamp, with the other columns as tiebreakers."""
    return F.struct(
        "timestamp",
        *(name for name in EVENT_COLUMNS if name not in ("timestamp", "event_id")),
    )


def _get_current_versions(events: DataFrame) -> DataFrame:
    return (
        events.where(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(F.max(_version_struct()).alias("version"))
    )


@job
def dedupe_raw_events(
    spark: SparkSession, data_dir: str, schema: str = CLEAN_SCHEMA
) -> DataFrame:
    """Write a deduplicated copy of the lake, including how many times each event was sent."""
    return Schema(spark, schema).replace_table(
        DEDUPED_TABLE, deduplicate_events(fleet_events(spark, data_dir))
    )


@job
def merge_landed_events(
    spark: SparkSession, data_dir: str, schema: str = CLEAN_SCHEMA
) -> DataFrame:
    """Write the lake's current rows as a table, then upsert the landed events into it."""
    target = Schema(spark, schema)
    write_current(target, CURRENT_TABLE, fleet_events(spark, data_dir))
    return upsert_events(target, CURRENT_TABLE, landed_events(spark, data_dir))
