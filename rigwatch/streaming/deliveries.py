"""Ingest messages incrementally and reconcile the live totals against the lake.

The job stops after each increment and restarts from its checkpoints, as it would when run on a
schedule or when recovering from an outage.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import ALLOWED_LATENESS, LOG_SNAPSHOT_TIME
from rigwatch.functions.times import MINUTE, period_end
from rigwatch.operators.joins import null_safe_join
from rigwatch.registry import job
from rigwatch.schema import BUILD, DEVICE_KEY
from rigwatch.sources.dataset import get_message_log
from rigwatch.sources.lake import LakeFolder
from rigwatch.sources.messages import MessageFolder
from rigwatch.streaming.ingest import start_lake_stream
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries
from rigwatch.streaming.windows import (
    WindowTable,
    aggregate_minute_build_health,
    extract_builds,
)
from rigwatch.workspace import new_folder_path

# Stop in the middle of a one-minute window, so that its totals are only partially aggregated.
STOP_AT = LOG_SNAPSHOT_TIME - timedelta(minutes=59, seconds=30)
HALF_HOURLY_CUTOFFS = tuple(
    LOG_SNAPSHOT_TIME - timedelta(minutes=minutes) for minutes in (90, 60, 30)
)

_DEVICE_MINUTE_KEY = ("window_end", *DEVICE_KEY)


class IncrementalIngest:
    """Ingests messages incrementally into a lake and per-minute live totals, both stored under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        self._spark = spark
        self._path = path
        self._lateness = lateness
        self._inbox = MessageFolder(f"{path}/inbox")
        self._lake = LakeFolder(f"{path}/lake")

    def deliver(self, messages: DataFrame) -> None:
        """Append messages to the input directory and run the job until they are processed."""
        self._inbox.send(messages)
        self.run()

    def run(self) -> None:
        """Run both queries from their checkpoints until all available messages are processed."""
        lake_query = start_lake_stream(
            self._inbox.stream(self._spark),
            self._lake,
            f"{self._path}/lake_checkpoint",
            AVAILABLE_NOW,
        )
        try:
            await_queries(lake_query, self._minutes().start(AVAILABLE_NOW))
        finally:
            lake_query.stop()

    def lake_events(self) -> DataFrame:
        """Return a snapshot of the lake. Events ingested later do not appear in the returned DataFrame."""
        return self._lake.read(self._spark)

    def with_live_totals(self, device_minutes: DataFrame) -> DataFrame:
        """Add the latest ``build_count`` and ``success_count`` emitted for each device and minute, defaulting to 0."""
        count_cols = ["build_count", "success_count"]
        totals = self._minutes().read().select(*_DEVICE_MINUTE_KEY, *count_cols)
        return null_safe_join(
            device_minutes, totals, _DEVICE_MINUTE_KEY, "left"
        ).fillna(0, count_cols)

    def _minutes(self) -> WindowTable:
        totals = aggregate_minute_build_health(
            extract_builds(self._inbox.stream(self._spark)), lateness=self._lateness
        )
        return WindowTable(totals, DEVICE_KEY, f"{self._path}/live")


def split_by_arrival(messages: DataFrame, cuts: Sequence[datetime]) -> list[DataFrame]:
    """Split messages by arrival time at each cutoff. A message received exactly at a cutoff goes in the later split."""
    at_or_after_cutoff = [
        F.lit(True),
        *(F.col("received_at") >= cutoff for cutoff in sorted(cuts)),
        F.lit(False),
    ]
    return [messages.where(start & ~end) for start, end in pairwise(at_or_after_cutoff)]


def _count_per_device_minute(events: DataFrame, count_col: str) -> DataFrame:
    return events.groupBy(
        period_end("timestamp", MINUTE).alias("window_end"), *DEVICE_KEY
    ).agg(F.count("*").alias(count_col))


@job
def stream_restart_recovery(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop the job partway through the log and restart it, to show that no events are lost or double-counted.

    A final restart finds no new messages and must be a no-op.
    """
    ingest = IncrementalIngest(spark, new_folder_path(spark, "restart"))
    before_stop, after_stop = split_by_arrival(
        get_message_log(data_dir).read(spark), [stop_at]
    )
    ingest.deliver(before_stop)
    counts_before_stop = _count_per_device_minute(
        ingest.lake_events(), "rows_before_stop"
    )
    ingest.deliver(after_stop)
    ingest.run()

    minute_counts = null_safe_join(
        _count_per_device_minute(ingest.lake_events(), "lake_rows"),
        counts_before_stop,
        _DEVICE_MINUTE_KEY,
        "left",
    )
    return ingest.with_live_totals(
        minute_counts.select(
            *_DEVICE_MINUTE_KEY, "rows_before_stop", "lake_rows"
        ).fillna(0)
    )


@job
def stream_late_build_policy(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = HALF_HOURLY_CUTOFFS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Reconcile build counts: each build is counted in its live window, or dropped as late and kept only in the lake."""
    ingest = IncrementalIngest(spark, new_folder_path(spark, "late_builds"), lateness)
    for increment in split_by_arrival(get_message_log(data_dir).read(spark), cuts):
        ingest.deliver(increment)

    builds = ingest.lake_events().where(
        (F.col("event_type") == BUILD) & F.isnotnull("timestamp")
    )
    minute_counts = ingest.with_live_totals(
        _count_per_device_minute(builds, "all_builds")
    )
    return minute_counts.withColumn(
        "dropped_count", F.col("all_builds") - F.col("build_count")
    ).drop("all_builds")
