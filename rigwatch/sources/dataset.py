"""Readers for the tables in a data directory. Each is stored as ``<name>.parquet``, either a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from rigwatch.schema import DEVICE_SCHEMA, HASH_SCHEMA, RECEIPT_SCHEMA
from rigwatch.sources.lake import LakeFolder
from rigwatch.sources.messages import MessageFolder


def get_event_lake(data_dir: str) -> LakeFolder:
    """Return the raw event lake in ``data_dir``."""
    return LakeFolder(f"{data_dir}/fleet_events.parquet")


def get_message_log(data_dir: str) -> MessageFolder:
    """Return the retained broker log in ``data_dir``."""
    return MessageFolder(f"{data_dir}/fleet_messages.parquet")


def fleet_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lake events without validation. Any column may be null and rows may be duplicated."""
    return get_event_lake(data_dir).read(spark)


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events that landed after the lake was last loaded."""
    return LakeFolder(f"{data_dir}/landed_events.parquet").read(spark)


def live_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dump of the key-value store, including expired keys and keys owned by other users."""
    return spark.read.schema(HASH_SCHEMA).parquet(f"{data_dir}/live_hashes.parquet")


def live_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live job's processing receipts for the messages it consumed."""
    return spark.read.schema(RECEIPT_SCHEMA).parquet(
        f"{data_dir}/live_receipts.parquet"
    )


def device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the device types officially supported by the device farm."""
    return spark.read.schema(DEVICE_SCHEMA).parquet(f"{data_dir}/device_types.parquet")
