"""Convert between broker messages and typed events. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rigwatch.functions.columns import prevent_filter_pushdown, alias_columns
from rigwatch.functions.wire import (
    encode_event_json,
    parse_event_time,
    parse_json_values,
    unwrap_single_object,
    restore_number_literal,
    topic_name,
    decode_utf8,
)
from rigwatch.schema import EVENT_COLUMNS, EVENT_SCHEMA


def decode_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each message into one row with the message columns in ``keep``, followed by the event ``fields``.

    If the payload is not a single JSON object, all event fields are null. A malformed field becomes
    null without affecting the others. Only the requested fields are parsed.
    """
    wire_schema = StructType(
        [
            (
                StructField(name, StringType())
                if name == "timestamp"
                else EVENT_SCHEMA[name]
            )
            for name in fields
        ]
    )
    payload = decode_utf8(F.col("msg_value"))
    parsed = messages.withColumn(
        "_values", prevent_filter_pushdown(parse_json_values(payload, wire_schema))
    )
    event = unwrap_single_object(F.col("_values"))
    columns = {name: event[name] for name in fields}
    for name in fields:
        if name == "timestamp":
            columns[name] = parse_event_time(event[name], payload)
        elif EVENT_SCHEMA[name].dataType == StringType():
            columns[name] = restore_number_literal(event[name], name, payload)
    return parsed.select(*keep, *alias_columns(columns))


def decode_events_of_type(
    messages: DataFrame,
    event_type: str,
    fields: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`decode_events`, but return only events of the given type.

    A matching payload contains either the literal type name or a Unicode escape. Pre-filtering on
    these substrings is much cheaper than parsing and eliminates most other messages.
    """
    payload = F.col("msg_value").cast("string")
    candidates = messages.where(
        payload.contains(f'"{event_type}"') | payload.contains("\\u00")
    )
    events = decode_events(candidates, ["event_type", *fields], keep)
    return events.where(F.col("event_type") == event_type).drop("event_type")


def encode_events(events: DataFrame) -> DataFrame:
    """Encode events as ``topic``, ``msg_key`` and ``msg_value``, dropping those with a null platform (the routing key)."""
    return events.where(F.isnotnull("platform")).select(
        topic_name().alias("topic"),
        F.nullif("platform", F.lit("")).cast("binary").alias("msg_key"),
        encode_event_json().cast("binary").alias("msg_value"),
    )
