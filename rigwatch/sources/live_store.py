"""Stores that back the live views with the latest one-minute build health window per device.

A micro-batch may update several windows for one device, in any order. An update is therefore applied
only if its window is later, or the same with at least as many builds, which also makes replays
idempotent. Every update refreshes the key's TTL, whether or not it is applied.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rigwatch.defaults import KEY_TTL
from rigwatch.functions.hashes import (
    HEALTH_FIELDS,
    KEY_PREFIX,
    encode_health_entries,
    live_key,
    parse_health_fields,
)
from rigwatch.functions.times import utc_text
from rigwatch.schema import DEVICE_KEY, HASH_SCHEMA
from rigwatch.sources.versions import Snapshot

_DEVICE_HEALTH_SCHEMA = """
    platform string, hardware string, window_end timestamp, build_count bigint, success_rate double,
    avg_duration_seconds double, written_at timestamp
"""
_KEY_BATCH_SIZE = 500


def is_unexpired(now: datetime, lifetime: timedelta = KEY_TTL) -> Column:
    """Return a predicate that is true when ``written_at`` is less than ``lifetime`` before ``now``."""
    return F.col("written_at") > now - lifetime


class DeviceStore:
    """Live build health in a typed table. Keys are separate columns, so nulls and colons cannot cause collisions."""

    def __init__(self, spark: SparkSession, path: str, lifetime: timedelta = KEY_TTL):
        self.lifetime = lifetime
        self._snapshot = Snapshot(spark, path, _DEVICE_HEALTH_SCHEMA)

    def keys(self) -> list[Column]:
        """Return the grouping keys used to aggregate builds for this store."""
        return [F.col(name) for name in DEVICE_KEY]

    def read(self, now: datetime) -> DataFrame:
        """Return one row per unexpired device."""
        return self._snapshot.read().where(is_unexpired(now, self.lifetime))

    def upsert(self, minute_metrics: DataFrame, now: datetime) -> None:
        """Upsert per-minute metrics and evict expired devices."""
        updates = minute_metrics.select(
            *DEVICE_KEY, *HEALTH_FIELDS, F.lit(now).alias("written_at")
        )
        merged = (
            self.read(now)
            .unionByName(updates)
            .groupBy(*DEVICE_KEY)
            .agg(
                F.max_by(
                    F.struct(*HEALTH_FIELDS),
                    F.struct("window_end", "build_count", "written_at"),
                ).alias("won"),
                F.max("written_at").alias("written_at"),
            )
        )
        self._snapshot.replace(merged.select(*DEVICE_KEY, "won.*", "written_at"))


class HashStore:
    """Live build health as string hashes in a key-value table shared with other applications.

    Each hash has an ``action``: ``inserted`` for a key created by an upsert, ``replaced`` for a
    loaded key overwritten by an update, otherwise ``kept``. With ``evict=False``, expired keys are
    retained, as they are in a dump. ``mirror`` is called with the hashes written by each upsert, for
    example to pass them to :func:`send_hashes`. Other applications' keys are stored in separate
    files, which only ``load`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lifetime: timedelta = KEY_TTL,
        *,
        evict: bool = True,
        mirror: Callable[[DataFrame], None] | None = None,
    ):
        self.lifetime = lifetime
        self._evict = evict
        self._mirror = mirror
        schema = StructType([*HASH_SCHEMA, StructField("action", StringType())])
        self._live, self._others = (
            Snapshot(spark, f"{path}/{subdir}", schema) for subdir in ("live", "others")
        )

    def keys(self) -> list[Column]:
        """Return the grouping keys used to aggregate builds for this store."""
        return [live_key().alias("store_key")]

    def exists(self) -> bool:
        """Return whether anything has been written to the store."""
        return self._live.exists()

    def load(self, hashes: DataFrame) -> None:
        """Overwrite the entire store with the given hashes."""
        loaded = hashes.withColumn("action", F.lit("kept"))
        is_live_key = F.col("store_key").startswith(KEY_PREFIX)
        self._others.replace(loaded.where(~is_live_key))
        self._live.replace(loaded.where(is_live_key))

    def read(self) -> DataFrame:
        """Read all stored hashes."""
        return self._live.read().unionByName(self._others.read())

    def upsert(self, minute_metrics: DataFrame, now: datetime) -> None:
        """Upsert per-minute metrics, preserving other applications' keys and fields."""
        existing = self._live.read().where(
            is_unexpired(now, self.lifetime) | F.lit(not self._evict)
        )
        updates = get_latest_hashes(minute_metrics).select(
            "store_key", F.col("entries").alias("offer")
        )

        has_update = F.isnotnull("offer")
        is_new = F.isnull("action")
        should_update = has_update & (_precedence("offer") >= _precedence("entries"))
        other_fields = F.filter(
            "entries", lambda entry: ~entry["field_name"].isin(*HEALTH_FIELDS)
        )
        updated_entries = F.coalesce(F.concat(other_fields, "offer"), "offer")
        action = F.when(is_new, "inserted").when(
            should_update & (F.col("action") == "kept"), "replaced"
        )
        merged = existing.join(updates, "store_key", "full").select(
            "store_key",
            F.when(should_update, updated_entries)
            .otherwise(F.col("entries"))
            .alias("entries"),
            F.when(has_update, F.lit(now))
            .otherwise(F.col("written_at"))
            .alias("written_at"),
            action.otherwise(F.col("action")).alias("action"),
        )
        self._live.replace(merged)
        if self._mirror:
            self._mirror(self._live.read().where(F.col("written_at") == now))


LiveStore = DeviceStore | HashStore


def get_latest_minutes(minute_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the health fields of the latest window per key, breaking ties by highest build count."""
    return (
        minute_metrics.groupBy(*keys)
        .agg(F.max(F.struct(*HEALTH_FIELDS)).alias("newest"))
        .select(*keys, "newest.*")
    )


def get_latest_hashes(minute_metrics: DataFrame) -> DataFrame:
    """Encode the latest window per ``store_key`` as a hash, with ``written_at`` set to the window end."""
    return (
        get_latest_minutes(minute_metrics, ["store_key"])
        .withColumns(
            {"written_at": F.col("window_end"), "window_end": utc_text("window_end")}
        )
        .select("store_key", encode_health_entries().alias("entries"), "written_at")
    )


def _precedence(entries_col: str) -> Column:
    """Return the sort key used to compare two hashes for the same key. Missing fields sort lowest."""
    fields = parse_health_fields(entries_col)
    return F.struct(
        fields["window_end"].alias("minute"), fields["build_count"].alias("builds")
    )


def send_hashes(
    hashes: DataFrame, connect: Callable[[], Any], lifetime: timedelta = KEY_TTL
) -> None:
    """Write hashes to Redis from the executors, resetting each key's TTL.

    ``connect`` returns a client compatible with ``redis.Redis``. Each partition opens one client and
    writes its keys in transactions, so readers never see a partially written hash.
    """
    ttl_seconds = int(lifetime.total_seconds())

    def write_partition(rows: Iterable[Row]) -> None:
        with connect() as client:
            pipeline = client.pipeline(transaction=True)
            for key_count, row in enumerate(rows, start=1):
                pipeline.hdel(row.store_key, *HEALTH_FIELDS)
                pipeline.hset(
                    row.store_key,
                    mapping={
                        name: value for name, value in row.entries if value is not None
                    },
                )
                pipeline.expire(row.store_key, ttl_seconds)
                if key_count % _KEY_BATCH_SIZE == 0:
                    pipeline.execute()
            pipeline.execute()

    hashes.select("store_key", "entries").foreachPartition(write_partition)
