"""Detect schema drift: producer data that the fixed event schema would silently drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.columns import prevent_filter_pushdown
from rigwatch.functions.wire import (
    json_type,
    parse_tagged_objects,
    unwrap_single_object,
    decode_utf8,
)
from rigwatch.registry import job
from rigwatch.schema import EVENT_COLUMNS, EVENT_SCHEMA
from rigwatch.sources.dataset import get_message_log

_SPARK_TO_JSON_TYPE = {
    "string": "string",
    "timestamp": "string",
    "double": "number",
    "boolean": "boolean",
}


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Classify each observed top-level field name and JSON type as ``expected``, ``mistyped`` or ``unknown``."""
    parsed = messages.withColumn(
        "objects",
        prevent_filter_pushdown(parse_tagged_objects(decode_utf8(F.col("msg_value")))),
    )
    fields = parsed.select(
        "received_at",
        F.inline(_deduplicate_entries(unwrap_single_object(F.col("objects")))),
    )
    grouped = fields.groupBy(
        F.substr("key", F.lit(2)).alias("field_name"),
        json_type(F.col("value")).alias("json_type"),
    )
    return grouped.agg(
        F.count("*").alias("message_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ).withColumn("status", _classify_field(F.col("field_name"), F.col("json_type")))


def _deduplicate_entries(fields: Column) -> Column:
    """Return the map's entries, keeping only the last occurrence of each duplicate key."""
    entries = F.map_entries(fields)
    keys = F.map_keys(fields)
    deduplicated = F.filter(
        entries,
        lambda entry, index: index
        == F.size(keys) - F.array_position(F.reverse(keys), entry["key"]),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def _classify_field(field_name: Column, actual_type: Column) -> Column:
    expected_types = F.create_map(
        *(
            F.lit(item)
            for field in EVENT_SCHEMA
            for item in (field.name, _SPARK_TO_JSON_TYPE[field.dataType.typeName()])
        )
    )
    return (
        F.when(~field_name.isin(*EVENT_COLUMNS), "unknown")
        .when(
            (actual_type == "null") | (actual_type == expected_types[field_name]),
            "expected",
        )
        .otherwise("mistyped")
    )


@job
def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the message log, flagging unknown fields and type mismatches."""
    return detect_schema_drift(get_message_log(data_dir).read(spark))
