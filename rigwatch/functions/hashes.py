"""Key-value encoding of live build health: one hash of string fields per device."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The live store's key format, and the placeholder for a null platform or hardware in a key.
KEY_PREFIX = "live:build_health:"
NULL_PLACEHOLDER = "None"
HEALTH_FIELDS = ("window_end", "build_count", "success_rate", "avg_duration_seconds")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def live_key(
    platform: Column | str = "platform", hardware: Column | str = "hardware"
) -> Column:
    """Build the live store key for a device."""
    placeholder = F.lit(NULL_PLACEHOLDER)
    return F.concat(
        F.lit(KEY_PREFIX),
        F.coalesce(platform, placeholder),
        F.lit(":"),
        F.coalesce(hardware, placeholder),
    )


def names_one_device(key: Column) -> Column:
    """Check whether a key has the live prefix followed by exactly one platform and one hardware name."""
    return key.startswith(KEY_PREFIX) & (F.size(F.split(key, ":")) == 4)


def parse_device_key(key: Column) -> list[Column]:
    """Extract ``platform`` and ``hardware`` from a live store key."""
    parts = F.split(key, ":")
    return [F.get(parts, 2).alias("platform"), F.get(parts, 3).alias("hardware")]


def encode_health_entries() -> Column:
    """Encode the health columns as hash entries. Nulls are omitted because a hash cannot store them."""
    entries = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).cast("string").alias("field_text"),
        )
        for name in HEALTH_FIELDS
    ]
    return F.filter(F.array(*entries), lambda entry: entry["field_text"].isNotNull())


def parse_health_fields(entries: Column | str = "entries") -> dict[str, Column]:
    """Parse hash entries into typed health columns. Missing or malformed fields become null."""
    return {
        "window_end": _get_field_text(entries, "window_end"),
        "build_count": _parse_integer(_get_field_text(entries, "build_count")),
        "success_rate": _parse_finite_number(_get_field_text(entries, "success_rate")),
        "avg_duration_seconds": _parse_finite_number(
            _get_field_text(entries, "avg_duration_seconds")
        ),
    }


def parse_health_with_defaults(entries: Column | str = "entries") -> list[Column]:
    """Parse the health fields for serving, defaulting missing or malformed values to an empty string or 0."""
    return [
        F.coalesce(value, F.lit("" if name == "window_end" else 0)).alias(name)
        for name, value in parse_health_fields(entries).items()
    ]


def _get_field_text(entries: Column | str, name: str) -> Column:
    """Return the string value of the last entry with the given field name."""
    matching_entries = F.filter(entries, lambda entry: entry["field_name"] == name)
    return F.try_element_at(matching_entries, F.lit(-1))["field_text"]


def _parse_integer(text: Column) -> Column:
    return F.regexp_extract(text, _INTEGER_PATTERN, 0).try_cast("bigint")


def _parse_finite_number(text: Column) -> Column:
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)
