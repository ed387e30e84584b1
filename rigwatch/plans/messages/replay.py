"""Move events between the lake and the message log, and reconcile the two."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators.codec import decode_events, encode_events
from rigwatch.operators.joins import apply_bloom_filter
from rigwatch.registry import job
from rigwatch.schema import EVENT_COLUMNS, TOPIC_PARTITION_KEY
from rigwatch.sources.dataset import fleet_events, get_message_log
from rigwatch.sources.messages import Broker, MessageFolder
from rigwatch.workspace import eager_checkpoint, new_folder_path

log = logging.getLogger(__name__)


def publish_events(events: DataFrame, broker: Broker) -> int:
    """Publish each event to its platform's topic and return the number skipped for having a null platform."""
    broker.send(encode_events(events))
    skipped_count = events.where(F.isnull("platform")).count()
    log.log(
        logging.WARNING if skipped_count else logging.INFO,
        "%d events had no platform and were not sent",
        skipped_count,
    )
    return skipped_count


def format_messages(messages: DataFrame) -> DataFrame:
    """Cast messages to strings and extract the raw event ID, field names and timestamp from each payload."""
    decoded = messages.select(
        "topic", F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )
    parsed = decoded.select(
        "*",
        F.json_tuple("msg_value", "event_id", "timestamp").alias(
            "event_id", "timestamp_text"
        ),
    )
    field_names = F.array_join(F.json_object_keys("msg_value"), ",").alias(
        "field_names"
    )
    return parsed.select(*decoded.columns, "event_id", field_names, "timestamp_text")


def reconcile(sent_events: DataFrame, lake_events: DataFrame) -> DataFrame:
    """Compare sent events with the lake and label each event ID ``missing``, ``same`` or ``differs``.

    A Bloom filter prunes most lake rows during the scan. The rest are unioned with the sent rows
    and aggregated, which avoids the fan-out that duplicates would cause in a join. Only IDs and
    hashes are shuffled, which limits the cost when the log is too large for the filter. Hashes are
    compared only within an event ID.
    """
    # Spark's hash skips nulls, so without null flags the same value in adjacent columns could hash identically.
    row_hash = F.xxhash64(
        *(part for name in EVENT_COLUMNS for part in (F.isnull(name), name))
    ).alias("version")
    sent = eager_checkpoint(
        sent_events.where(F.isnotnull("event_id")).select("event_id", row_hash)
    )
    stored = apply_bloom_filter(lake_events, sent, "event_id").select(
        "event_id", row_hash
    )
    combined = sent.withColumn("is_sent", F.lit(True)).unionByName(
        stored.withColumn("is_sent", F.lit(False))
    )
    version_counts = combined.groupBy("event_id", "version").agg(
        F.count_if("is_sent").alias("sent"),
        F.count_if(~F.col("is_sent")).alias("stored"),
    )
    status = (
        F.when(F.max("stored") == 0, "missing")
        .when(F.min("stored") > 0, "same")
        .otherwise("differs")
    )
    event_statuses = version_counts.groupBy("event_id").agg(
        F.sum("sent").alias("message_count"),
        F.sum("stored").alias("lake_rows"),
        status.alias("status"),
    )
    return event_statuses.where(F.col("message_count") > 0)


@job
def publish_event_messages(
    spark: SparkSession, data_dir: str, outbox: str | None = None
) -> DataFrame:
    """Replay the lake as JSON messages into a message folder and return the folder's contents.

    To replay into Kafka instead, pass ``KafkaTopics`` to :func:`publish_events`.
    """
    sink = MessageFolder(outbox or new_folder_path(spark, "outbox"), pattern=None)
    publish_events(fleet_events(spark, data_dir), sink)
    return format_messages(sink.read(spark))


@job
def decode_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the retained log, keeping each event's topic, partition, offset and receive time for tracing."""
    return decode_events(
        get_message_log(data_dir).read(spark),
        keep=[*TOPIC_PARTITION_KEY, "msg_offset", "received_at"],
    )


@job
def reconcile_messages_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which events would be new, duplicate or conflicting if the log were replayed into the lake."""
    return reconcile(
        decode_events(get_message_log(data_dir).read(spark)),
        fleet_events(spark, data_dir),
    )
