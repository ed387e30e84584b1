"""Read current build health from the key-value store, and rebuild the store if it is lost."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import KEY_TTL, LAKE_SNAPSHOT_TIME, STORE_SNAPSHOT_TIME
from rigwatch.functions.hashes import (
    parse_device_key,
    live_key,
    names_one_device,
    parse_health_with_defaults,
)
from rigwatch.functions.rates import build_health
from rigwatch.functions.times import MINUTE, period_end, shift_timestamp
from rigwatch.plans.serving.shapes import LIVE_BUILD_HEALTH
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY
from rigwatch.sources.dataset import device_types, live_hashes
from rigwatch.sources.live_store import HashStore, get_latest_hashes, is_unexpired
from rigwatch.workspace import new_folder_path


def get_live_health(
    hashes: DataFrame, now: datetime, lifetime: timedelta = KEY_TTL
) -> DataFrame:
    """Return one row per device with an active hash, skipping keys that do not identify exactly one device."""
    key = F.col("store_key")
    active_hashes = _filter_active_hashes(hashes, now, lifetime).where(
        names_one_device(key)
    )
    return LIVE_BUILD_HEALTH.conform(
        active_hashes.select(*parse_device_key(key), *parse_health_with_defaults())
    )


def look_up_devices(
    hashes: DataFrame, devices: DataFrame, now: datetime, lifetime: timedelta = KEY_TTL
) -> DataFrame:
    """Return one row per distinct requested device: status 200 with its health, or 404 with nulls.

    The store is first semi-joined to the requested keys, since the outer join can only broadcast the store side.
    """
    requests = devices.select(*DEVICE_KEY, live_key().alias("store_key")).distinct()
    requested_hashes = _filter_active_hashes(hashes, now, lifetime).join(
        requests, "store_key", "left_semi"
    )
    matches = requested_hashes.select(
        "store_key",
        F.lit(HTTPStatus.OK.value).alias("status"),
        *parse_health_with_defaults()
    )
    return (
        requests.join(matches, "store_key", "left")
        .drop("store_key")
        .fillna({"status": HTTPStatus.NOT_FOUND.value})
    )


def create_device_request(
    spark: SparkSession, platform: str, hardware: str
) -> DataFrame:
    """Create a single-row lookup request for a device."""
    return (
        spark.range(1, numPartitions=1)
        .select(F.lit(platform), F.lit(hardware))
        .toDF(*DEVICE_KEY)
    )


def minute_health(builds: DataFrame, group_keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate build health per group and minute; the batch equivalent of the streaming aggregation."""
    timestamped_builds = builds.where(F.isnotnull("build_ts"))
    return timestamped_builds.groupBy(
        *group_keys, period_end("build_ts", MINUTE).alias("window_end")
    ).agg(*build_health())


def rebuild_hashes(
    builds: DataFrame, now: datetime, lifetime: timedelta = KEY_TTL
) -> DataFrame:
    """Recompute the store's hashes as of ``now``, reading only builds within the TTL plus one minute."""
    recent_builds = builds.where(
        (F.col("build_ts") < now) & (F.col("build_ts") > now - lifetime - MINUTE)
    )
    return get_latest_hashes(
        minute_health(recent_builds, [live_key().alias("store_key")])
    ).where(is_unexpired(now, lifetime))


def _filter_active_hashes(
    hashes: DataFrame, now: datetime, lifetime: timedelta
) -> DataFrame:
    return hashes.where(is_unexpired(now, lifetime) & (F.size("entries") > 0))


@job
def serve_live_build_health(
    spark: SparkSession,
    data_dir: str,
    now: datetime = STORE_SNAPSHOT_TIME,
    lifetime: timedelta = KEY_TTL,
) -> DataFrame:
    """List every device's current build health from the key-value store."""
    return get_live_health(live_hashes(spark, data_dir), now, lifetime)


@job
def serve_live_lookup(
    spark: SparkSession,
    data_dir: str,
    now: datetime = STORE_SNAPSHOT_TIME,
    lifetime: timedelta = KEY_TTL,
    platform: str | None = None,
    hardware: str | None = None,
) -> DataFrame:
    """Look up the given device, registered or not, in the key-value store. Defaults to all registered devices."""
    if (platform is None) != (hardware is None):
        raise ValueError("it takes both platform and hardware to name a device")
    devices = (
        device_types(spark, data_dir)
        if platform is None
        else create_device_request(spark, platform, hardware)
    )
    return look_up_devices(live_hashes(spark, data_dir), devices, now, lifetime)


@job
def rebuild_live_store(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LAKE_SNAPSHOT_TIME,
    lifetime: timedelta = KEY_TTL,
) -> DataFrame:
    """Recover a lost key-value store from the lake and return its contents."""
    store = HashStore(spark, new_folder_path(spark, "live_store"), lifetime)
    store.load(rebuild_hashes(read_staged_builds(spark, data_dir), now, lifetime))
    return store.read().select(
        "store_key",
        *parse_health_with_defaults(),
        shift_timestamp("written_at", lifetime).alias("expires_at")
    )
