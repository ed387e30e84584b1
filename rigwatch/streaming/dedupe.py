"""Deduplicate the event stream by event ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rigwatch.defaults import LAKE_TRIGGER
from rigwatch.operators.codec import decode_events
from rigwatch.operators.joins import union_tables
from rigwatch.registry import job
from rigwatch.schema import ARRIVAL_ORDER, EVENT_COLUMNS, EVENT_SCHEMA, MESSAGE_SCHEMA
from rigwatch.sources.dataset import get_message_log
from rigwatch.sources.versions import BatchLog
from rigwatch.streaming.runtime import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_SETTINGS,
    Trigger,
    foreach_batch_sink,
    await_queries,
    start_stream,
)
from rigwatch.workspace import new_folder_path


def flag_new_event_ids(messages: DataFrame) -> DataFrame:
    """Union each micro-batch's messages with one ``is_new`` flag row per ``event_id``. Requires update mode.

    State holds only the IDs and their first and last batch timestamps; an ID is new while the two are equal.
    Unlike ``dropDuplicates``, this partially aggregates duplicates before the shuffle.
    """
    events = decode_events(messages, keep=ARRIVAL_ORDER).where(F.isnotnull("event_id"))
    message = F.struct(
        *ARRIVAL_ORDER, *(name for name in EVENT_COLUMNS if name != "event_id")
    )
    event_ids = (
        decode_events(messages, ["event_id"])
        .dropna()
        .withColumn("batch_time", F.current_timestamp())
    )
    new_id_flags = event_ids.groupBy("event_id").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return union_tables(
        events.select("event_id", message.alias("message")), new_id_flags
    )


def deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Return the first message to arrive for each new event ID in a micro-batch from :func:`flag_new_event_ids`."""
    first_per_id = batch.groupBy("event_id").agg(
        F.min("message").alias("first"), F.bool_or("is_new").alias("is_new")
    )
    return (
        first_per_id.where("is_new")
        .select("event_id", "first.*")
        .select(*EVENT_COLUMNS, "received_at")
    )


class DeduplicatedEvents:
    """A table of each event's first occurrence, stored under ``path``. Seen IDs are kept on disk indefinitely."""

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self._events = BatchLog(
            spark,
            f"{path}/events",
            StructType([*EVENT_SCHEMA, MESSAGE_SCHEMA["received_at"]]),
        )

    def start(
        self, messages: DataFrame, every: Trigger = LAKE_TRIGGER
    ) -> StreamingQuery:
        """Start the query that appends events with previously unseen IDs."""
        sink = foreach_batch_sink(
            lambda batch, batch_id: self._events.write(
                deduplicate_batch(batch), batch_id
            )
        )
        return start_stream(
            flag_new_event_ids(messages),
            sink,
            self._checkpoint,
            every,
            "update",
            ROCKSDB_STATE_SETTINGS,
        )

    def read(self) -> DataFrame:
        """Read all deduplicated events written so far."""
        return self._events.read()


@job
def stream_dedupe_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, keeping the first message for each event ID."""
    events = DeduplicatedEvents(
        spark, folder or new_folder_path(spark, "unique_events")
    )
    await_queries(events.start(get_message_log(data_dir).stream(spark), AVAILABLE_NOW))
    return events.read()
