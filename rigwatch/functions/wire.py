"""Event wire format: one UTF-8 JSON object per message, published to a per-platform topic."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from rigwatch.schema import EVENT_COLUMNS

# The topic prefix and timestamp format used by producers.
TOPIC_PREFIX = "fleet.events."
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER_PATTERN = r"(-?\d[\d.eE+-]*+)"

# How the parser normalises numbers read into a string field: floats, overflowing values and negative zero.
_NORMALISED_FLOAT_PATTERN = r"\A-?\d+\.\d+(?:E-?\d+)?\z"
_NORMALISED_FLOAT_EXTREMES = ('"Infinity"', '"-Infinity"', "0")

# The sentinel field name is random so that producers cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# Epoch seconds at the start of year 1 and the end of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def topic_name(platform: Column | str = "platform") -> Column:
    """Build the topic name for a platform's events."""
    return F.concat(F.lit(TOPIC_PREFIX), F.lower(platform))


def encode_event_json() -> Column:
    """Serialise the non-null event columns as a JSON object, with a microsecond-precision UTC timestamp."""
    options = {
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    return F.to_json(F.struct(*EVENT_COLUMNS), options)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_json_values(text: Column, schema: StructType | MapType) -> Column:
    """Parse top-level JSON objects into an array ending in a sentinel; see :func:`unwrap_single_object`.

    By default, the parser stops after the first value and ignores trailing content. Wrapping the
    input in an array forces it to continue, and input that closes the array early loses the sentinel.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_END_SENTINEL, StringType())])
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":""}}]')),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )


def unwrap_single_object(values: Column) -> Column:
    """Return the parsed object if the input was exactly one JSON object, otherwise null."""
    return F.when(
        (F.size(values) == 2) & F.get(values, 1)[_END_SENTINEL].isNotNull(),
        F.get(values, 0),
    )


def restore_number_literal(
    field_text: Column, field_name: str, message_text: Column
) -> Column:
    """Return a string field's value, restoring the original literal if the producer sent a JSON number.

    The parser normalises decimals and exponents, so the commit ``1234567e12`` would become
    ``1.234567E18``. The message is reparsed, with all numbers quoted, only when the value looks normalised.
    """
    quoted_json = F.regexp_replace(
        message_text, f"{_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}", '"$1$2"'
    )
    original_literal = F.from_json(
        quoted_json,
        StructType([StructField(field_name, StringType())]),
        _STRICT_JSON_OPTIONS,
    )[field_name]
    is_float = field_text.contains(".") & field_text.rlike(_NORMALISED_FLOAT_PATTERN)
    return F.when(
        is_float | field_text.isin(*_NORMALISED_FLOAT_EXTREMES), original_literal
    ).otherwise(field_text)


def parse_event_time(field_text: Column, message_text: Column) -> Column:
    """Parse a timestamp field from an ISO-8601 string with a UTC offset, or from integer epoch seconds.

    The extracted value does not distinguish a JSON number from a numeric string, so the rare
    messages without an ISO timestamp are reparsed.
    """
    epoch_seconds = F.from_json(message_text, "timestamp bigint", _STRICT_JSON_OPTIONS)[
        "timestamp"
    ]
    return F.when(
        field_text.rlike(_ISO_TIMESTAMP_PATTERN), field_text.try_cast("timestamp")
    ).when(
        field_text.isNotNull()
        & epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.timestamp_seconds(epoch_seconds),
    )


def parse_tagged_objects(text: Column) -> Column:
    """Parse JSON objects with any schema into string-to-string maps, using :func:`parse_json_values`.

    Every string, including keys, is tagged with a leading quote to distinguish ``"1"`` from ``1``.
    """
    tagged_json = F.regexp_replace(text, _JSON_STRING_PATTERN, r'"\\"$1"')
    return parse_json_values(tagged_json, MapType(StringType(), StringType()))


def json_type(tagged_value: Column) -> Column:
    """Return the JSON type of a value from :func:`parse_tagged_objects`."""
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith('"'), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
