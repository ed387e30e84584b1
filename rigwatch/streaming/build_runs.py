"""Stream-stream join of test runs to builds, which enriches live results with a branch and commit."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigwatch.defaults import ALLOWED_LATENESS, LIVE_TRIGGER
from rigwatch.functions.times import EPOCH, HOUR, SECOND, shift_timestamp
from rigwatch.registry import job
from rigwatch.schema import ARRIVAL_ORDER, BUILD, DEVICE_KEY, TEST_RUN
from rigwatch.session import get_fixed_partition_count
from rigwatch.sources.dataset import get_message_log
from rigwatch.sources.versions import Snapshot
from rigwatch.streaming.runtime import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_SETTINGS,
    Trigger,
    format_interval,
    parquet_sink,
    await_queries,
    start_stream,
)
from rigwatch.streaming.windows import extract_events
from rigwatch.workspace import new_folder_path

_MIN_SALT_BUCKETS = 4
_JOINED_COLUMN_TYPES = {
    "build_event_id": "string",
    "build_ts": "timestamp",
    "platform": "string",
    "hardware": "string",
    "branch": "string",
    "commit_sha": "string",
    "test_event_id": "string",
    "test_ts": "timestamp",
    "suite": "string",
    "passed": "boolean",
    "flaky": "boolean",
}


def salt_events(
    messages: DataFrame, num_buckets: int, max_clock_lead: timedelta | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return builds replicated across all salt buckets, and test runs hashed into one bucket each.

    All builds are salted because a soak test can turn any of them into a hot key at any time.
    """
    builds = (
        extract_events(
            messages,
            BUILD,
            ["event_id", *DEVICE_KEY, "branch", "commit_sha"],
            max_clock_lead,
        )
        .withColumnsRenamed({"event_id": "build_id", "timestamp": "build_ts"})
        .withColumn(
            "build_lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )
    )
    runs = (
        extract_events(
            messages,
            TEST_RUN,
            ["build_event_id", "event_id", "suite", "passed", "flaky"],
            max_clock_lead,
        )
        .withColumnsRenamed({"event_id": "test_event_id", "timestamp": "test_ts"})
        .withColumn(
            "run_lane",
            F.pmod(F.hash("msg_offset", "test_event_id", "test_ts"), num_buckets),
        )
    )
    return builds.drop(*ARRIVAL_ORDER), runs.drop(*ARRIVAL_ORDER)


def join_runs_with_builds(
    messages: DataFrame,
    num_buckets: int,
    within: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
    max_clock_lead: timedelta | None = None,
) -> DataFrame:
    """Join test runs to builds on build ID, where the run ended at most ``within`` after the build.

    Either side may arrive first. Rows are evicted from state once the watermark rules out further matches.
    Salting spreads one build's runs over ``num_buckets`` tasks; the bucket count does not affect the result.
    """
    builds, runs = salt_events(messages, num_buckets, max_clock_lead)
    # Events tracked by arrival time can be out of order by the allowed lateness plus the maximum clock lead.
    tolerance = timedelta() if max_clock_lead is None else lateness + max_clock_lead
    build_tracked = F.col("build_tracked")
    join_conditions = [
        F.col("build_id") == F.col("build_event_id"),
        F.col("build_lane") == F.col("run_lane"),
        F.col("test_ts").between(
            F.col("build_ts"), shift_timestamp("build_ts", within)
        ),
        F.col("run_tracked").between(
            build_tracked - F.lit(tolerance), build_tracked + F.lit(within + tolerance)
        ),
    ]
    joined = _with_watermark(builds, "build_tracked", lateness).join(
        _with_watermark(runs, "run_tracked", lateness), join_conditions
    )
    return joined.select(*_JOINED_COLUMN_TYPES)


def _with_watermark(
    events: DataFrame, watermark_col: str, lateness: timedelta
) -> DataFrame:
    """Watermark ``tracked_at`` as ``watermark_col``, clamped to after the Unix epoch (the initial watermark)."""
    clamped = events.withColumn(
        watermark_col, F.greatest("tracked_at", F.lit(EPOCH + SECOND))
    ).drop("tracked_at")
    return clamped.withWatermark(watermark_col, format_interval(lateness))


class BuildRuns:
    """A table of test runs joined to their builds, stored under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, max_clock_lead: timedelta | None = None
    ):
        self._spark = spark
        self._path = path
        self._max_clock_lead = max_clock_lead

    def lanes(self) -> int:
        """Return the number of salt buckets. Join state is keyed by salt, so the count is persisted on first start.

        The count is the square root of the partition count. At that size, one bucket of a build with a third
        of all runs holds about as many rows as one partition's share of the replicated builds.
        """
        snapshot = Snapshot(self._spark, f"{self._path}/lanes", "lanes int")
        if not snapshot.exists():
            num_buckets = max(
                _MIN_SALT_BUCKETS, math.isqrt(get_fixed_partition_count(self._spark))
            )
            snapshot.replace(
                self._spark.range(1, numPartitions=1).select(
                    F.lit(num_buckets).alias("lanes")
                )
            )
        return snapshot.read().first().lanes

    def start(
        self, messages: DataFrame, every: Trigger = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start the query that appends joined rows to the table."""
        joined = join_runs_with_builds(
            messages, self.lanes(), max_clock_lead=self._max_clock_lead
        )
        sink = parquet_sink(f"{self._path}/matches")
        return start_stream(
            joined,
            sink,
            f"{self._path}/checkpoint",
            every,
            settings=ROCKSDB_STATE_SETTINGS,
        )

    def read(self) -> DataFrame:
        """Read all joined rows written so far."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _JOINED_COLUMN_TYPES.items()
        )
        return self._spark.read.schema(schema).parquet(f"{self._path}/matches")


@job
def stream_build_test_join(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_clock_lead: timedelta | None = None,
) -> DataFrame:
    """Join streaming test runs to their builds, regardless of arrival order."""
    table = BuildRuns(
        spark, folder or new_folder_path(spark, "build_runs"), max_clock_lead
    )
    await_queries(table.start(get_message_log(data_dir).stream(spark), AVAILABLE_NOW))
    return table.read()
