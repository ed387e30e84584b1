"""SparkSession setup. Job results do not depend on these settings, including the session time zone."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Spark's default Parquet timestamp encoding (INT96) has no usable statistics, which prevents predicate pushdown.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Maps (session, setting) to the original value, followed by the active overrides from all threads.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    name: str = "rigwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and resources come from ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for streaming state and table buckets, which Spark cannot coalesce later.

    Uses the session's shuffle partition count. If that is unset in local mode, uses the number of
    cores instead of Spark's default of 200.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None and spark.sparkContext.master.startswith(
        "local"
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Each original value is restored when its last active override exits."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _overrides_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values = _overrides.setdefault((spark, name), [previous_value])
        values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _overrides[spark, name]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
