"""Accept valid events and quarantine invalid messages with a rejection reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigwatch.defaults import LAKE_TRIGGER
from rigwatch.functions.wire import topic_name
from rigwatch.operators.codec import decode_events
from rigwatch.registry import job
from rigwatch.schema import (
    ARRIVAL_ORDER,
    BUILD,
    DEVICE_KEY,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    TOPIC_PARTITION_KEY,
    TEST_RUN,
)
from rigwatch.sources.dataset import get_message_log
from rigwatch.sources.versions import BatchLog
from rigwatch.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    foreach_batch_sink,
    await_queries,
    start_stream,
)
from rigwatch.workspace import new_folder_path

_REJECTED_SCHEMA = """
    topic string, msg_partition bigint, msg_offset bigint, received_at timestamp, event_id string,
    reason string, msg_value binary
"""


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add the first rejection ``reason``, if any. Only rejected rows keep the raw payload."""
    validated = decode_events(messages, keep=[*ARRIVAL_ORDER, "msg_value"]).withColumn(
        "reason", _rejection_reason()
    )
    return validated.withColumn(
        "msg_value", F.when(F.isnotnull("reason"), F.col("msg_value"))
    )


class Quarantine:
    """Store accepted events and rejected messages in separate tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self.accepted = BatchLog(spark, f"{path}/accepted", EVENT_SCHEMA)
        self.rejected = BatchLog(spark, f"{path}/rejected", _REJECTED_SCHEMA)

    def start(
        self, messages: DataFrame, every: Trigger = LAKE_TRIGGER
    ) -> StreamingQuery:
        """Start routing each message to exactly one of the two tables."""
        return start_stream(
            validate_messages(messages),
            foreach_batch_sink(self._write),
            self._checkpoint,
            every,
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.accepted.write(batch.where(F.isnull("reason")), batch_id)
            self.rejected.write(batch.where(F.isnotnull("reason")), batch_id)
        finally:
            batch.unpersist()


def _payload_size_bytes() -> Column:
    return F.zeroifnull(F.octet_length("msg_value")).cast("bigint")


def _rejection_reason() -> Column:
    """Return the first failed validation rule, or null. Lateness and duplication do not cause rejection."""
    event_type = F.coalesce("event_type", F.lit(""))
    all_fields_null = F.least(*(F.isnull(name) for name in EVENT_COLUMNS))
    is_device_missing = (
        F.least(*(F.coalesce(name, F.lit("")) for name in DEVICE_KEY)) == ""
    )
    outcome = F.when(event_type == BUILD, F.col("success")).otherwise(F.col("passed"))
    return (
        F.when(_payload_size_bytes() == 0, "empty")
        .when(all_fields_null, "unreadable")
        .when(~event_type.isin(BUILD, TEST_RUN), "unknown_type")
        .when(F.isnull("event_id"), "missing_id")
        .when(F.isnull("timestamp"), "bad_timestamp")
        .when(is_device_missing, "missing_device")
        .when(outcome.isNull(), "missing_outcome")
        .when(F.col("topic") != topic_name(), "wrong_topic")
    )


@job
def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate the streamed messages, and return the rejected ones with their reasons."""
    quarantine = Quarantine(spark, folder or new_folder_path(spark, "quarantine"))
    await_queries(
        quarantine.start(get_message_log(data_dir).stream(spark), AVAILABLE_NOW)
    )
    rejected = quarantine.rejected.read()
    return rejected.select(
        *TOPIC_PARTITION_KEY,
        "msg_offset",
        "event_id",
        "reason",
        _payload_size_bytes().alias("value_bytes"),
    )
