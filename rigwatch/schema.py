"""The fixed schemas of the telemetry tables, and the column groups that jobs share."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct_type(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Values of event_type. Matching is exact, so "Build" and "build " match neither type.
BUILD = "build"
TEST_RUN = "test_run"

# Both event types share one flat schema; fields specific to the other type are null.
EVENT_SCHEMA = _struct_type(
    event_type=StringType(),
    event_id=StringType(),
    build_event_id=StringType(),
    timestamp=TimestampType(),
    platform=StringType(),
    hardware=StringType(),
    branch=StringType(),
    commit_sha=StringType(),
    suite=StringType(),
    duration_seconds=DoubleType(),
    queue_seconds=DoubleType(),
    success=BooleanType(),
    passed=BooleanType(),
    flaky=BooleanType(),
    signing_ok=BooleanType(),
    crash_on_test=BooleanType(),
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Partition column for stored events, holding the event's UTC date.
EVENT_DATE = "event_date"

MESSAGE_SCHEMA = _struct_type(
    msg_offset=LongType(),
    topic=StringType(),
    msg_partition=LongType(),
    received_at=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# One row per attempt by the live job to process a message. visible_at is null for failed attempts.
RECEIPT_SCHEMA = _struct_type(
    msg_offset=LongType(),
    topic=StringType(),
    msg_partition=LongType(),
    picked_up_at=TimestampType(),
    visible_at=TimestampType(),
    too_late=BooleanType(),
)

HASH_SCHEMA = _struct_type(
    store_key=StringType(),
    entries=ArrayType(_struct_type(field_name=StringType(), field_text=StringType())),
    written_at=TimestampType(),
)

DEVICE_SCHEMA = _struct_type(platform=StringType(), hardware=StringType())

# Hardware names are not unique across platforms, so devices need a composite key.
DEVICE_KEY = ("platform", "hardware")
SUITE_DEVICE_KEY = ("suite", *DEVICE_KEY)

# Keys for a topic partition and a message, and the sort columns that define a total arrival order.
TOPIC_PARTITION_KEY = ("topic", "msg_partition")
MESSAGE_KEY = (*TOPIC_PARTITION_KEY, "msg_offset")
ARRIVAL_ORDER = ("received_at", *MESSAGE_KEY)
