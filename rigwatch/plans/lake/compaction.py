"""Compact the small files written by the stream into a few files per event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.registry import job
from rigwatch.schema import BUILD, EVENT_DATE, TEST_RUN
from rigwatch.session import TIMESTAMP_PUSHDOWN_SETTINGS, configured
from rigwatch.sources.dataset import fleet_events, landed_events
from rigwatch.sources.lake import with_event_date
from rigwatch.workspace import new_folder_path

TARGET_FILE_BYTES = 256 * 2**20


def compact(
    events: DataFrame, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the events to a new lake directory partitioned by date, then read them back.

    A low-volume date is written as one file, and a high-volume date is split into files of up to
    roughly ``file_bytes``. Rows are sorted by event type and timestamp to enable data skipping
    when filtering by event type.
    """
    spark = events.sparkSession
    source_count = events.count()
    settings = {
        **TIMESTAMP_PUSHDOWN_SETTINGS,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes),
    }

    dated_events = with_event_date(events)
    with configured(spark, settings):
        clustered = dated_events.hint("rebalance", EVENT_DATE).sortWithinPartitions(
            EVENT_DATE, "event_type", "timestamp"
        )
        clustered.write.partitionBy(EVENT_DATE).parquet(target)

    compacted = spark.read.schema(dated_events.schema).parquet(target)
    written_count = compacted.count()
    if written_count != source_count:
        raise RuntimeError(
            f"{target} holds {written_count} rows, but its source has {source_count}"
        )
    return compacted


def summarise_date_partitions(compacted: DataFrame) -> DataFrame:
    """Return the row counts, time range and file count of each date partition in a compacted lake."""
    return compacted.groupBy(EVENT_DATE).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("event_type") == BUILD).alias("build_rows"),
        F.count_if(F.col("event_type") == TEST_RUN).alias("test_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("_metadata.file_path").alias("file_count"),
    )


@job
def compact_lake_by_date(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write a date-partitioned copy of the lake and landed events to enable partition pruning."""
    lake = fleet_events(spark, data_dir).unionByName(landed_events(spark, data_dir))
    return summarise_date_partitions(
        compact(lake, target or new_folder_path(spark, "compacted_lake"), file_bytes)
    )
