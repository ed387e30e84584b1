"""Builders for synthetic events, messages and hashes. Timestamps are naive and interpreted as UTC."""

import json
from collections.abc import Iterable
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rigwatch.plans.warehouse.staging import BUILDS, RUNS
from rigwatch.schema import (
    BUILD,
    DEVICE_SCHEMA,
    EVENT_SCHEMA,
    HASH_SCHEMA,
    MESSAGE_SCHEMA,
    RECEIPT_SCHEMA,
    TEST_RUN,
)
from rigwatch.sources.messages import MessageFolder

SCHEMAS = {
    "fleet_events": EVENT_SCHEMA,
    "landed_events": EVENT_SCHEMA,
    "fleet_messages": MESSAGE_SCHEMA,
    "live_hashes": HASH_SCHEMA,
    "live_receipts": RECEIPT_SCHEMA,
    "device_types": DEVICE_SCHEMA,
}

_offsets = count()


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp. The date defaults to 18 March 2026 if only a time is given."""
    return text and datetime.fromisoformat(
        text if "-" in text else f"2026-03-18 {text}"
    )


def utc(text: str) -> datetime:
    """Like :func:`at`, but return a timezone-aware UTC datetime, as the library's parameters require."""
    return at(text).replace(tzinfo=timezone.utc)


def build(time: str | None, **fields) -> dict:
    defaults = {"platform": "alpha", "hardware": "A1", "success": True}
    return {"event_type": BUILD, "timestamp": at(time), **defaults, **fields}


def run(time: str | None, **fields) -> dict:
    defaults = {"platform": "alpha", "hardware": "A1", "suite": "Smoke", "passed": True}
    return {"event_type": TEST_RUN, "timestamp": at(time), **defaults, **fields}


def make_payload(event: dict) -> bytes:
    """Serialise an event to JSON as a producer would, omitting null fields."""
    non_null_fields = {
        name: value for name, value in event.items() if value is not None
    }
    return json.dumps(
        non_null_fields, default=lambda time: f"{time.isoformat()}+00:00"
    ).encode()


def message(value: dict | bytes | None, received: str = "12:00:00", **fields) -> dict:
    """Build a message with the next unused offset."""
    return {
        "msg_offset": next(_offsets),
        "topic": "fleet.events.alpha",
        "msg_partition": 0,
        "received_at": at(received),
        "msg_value": make_payload(value) if isinstance(value, dict) else value,
        **fields,
    }


def make_stored_hash(key: str, written_at: str | None, **fields: str | None) -> dict:
    entries = [
        {"field_name": name, "field_text": text} for name, text in fields.items()
    ]
    return {"store_key": key, "entries": entries, "written_at": at(written_at)}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_builds_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return BUILDS.rows(make_df(spark, events))


def make_runs_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return RUNS.rows(make_df(spark, events))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write each table under ``folder`` as two Parquet part files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                make_arrow_table(rows, schema),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


class MessageFolderWriter:
    """Writes test messages to a message folder, one file per batch."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.source = MessageFolder(str(folder))
        self._paths = (folder / f"delivery-{index}.parquet" for index in count())

    def deliver(self, messages: Iterable[dict]) -> None:
        pq.write_table(make_arrow_table(messages, MESSAGE_SCHEMA), next(self._paths))
