"""Event-time window aggregations: per-minute build health and a sliding flake rate."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigwatch.defaults import ALLOWED_LATENESS, LIVE_TRIGGER
from rigwatch.functions.rates import build_health, share
from rigwatch.functions.times import EPOCH, MINUTE, SECOND, shift_timestamp
from rigwatch.operators.codec import decode_events_of_type
from rigwatch.registry import job
from rigwatch.schema import ARRIVAL_ORDER, BUILD, DEVICE_KEY, TEST_RUN
from rigwatch.sources.dataset import get_message_log
from rigwatch.sources.versions import BatchLog
from rigwatch.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    foreach_batch_sink,
    format_interval,
    await_queries,
    start_stream,
)
from rigwatch.workspace import new_folder_path

FLAKE_WINDOW = timedelta(minutes=30)
FLAKE_SLIDE = timedelta(minutes=5)


def extract_events(
    messages: DataFrame,
    event_type: str,
    fields: Sequence[str],
    max_clock_lead: timedelta | None = None,
) -> DataFrame:
    """Return timestamped events of one type with their log position and the watermark column ``tracked_at``.

    ``tracked_at`` defaults to event time, so one far-future event closes every open window. With
    ``max_clock_lead``, an event dated more than that past its arrival uses its arrival time instead.
    No event is dropped for clock skew, and one with no arrival time keeps its event time. Query progress
    counts the skewed events as ``dated_ahead`` under the observed metric ``<event_type>_clocks``.
    """
    events = decode_events_of_type(
        messages, event_type, ["timestamp", *fields], ARRIVAL_ORDER
    ).dropna(subset="timestamp")
    if max_clock_lead is None:
        return events.withColumn("tracked_at", F.col("timestamp"))
    is_future_dated = F.col("timestamp") > shift_timestamp(
        "received_at", max_clock_lead
    )
    observed = events.observe(
        f"{event_type}_clocks", F.count_if(is_future_dated).alias("dated_ahead")
    )
    return observed.withColumn(
        "tracked_at",
        F.when(is_future_dated, F.col("received_at")).otherwise(F.col("timestamp")),
    )


def aggregate_windows(
    events: DataFrame,
    keys: Sequence[Column | str],
    aggregations: Sequence[Column],
    window_size: timedelta,
    slide: timedelta | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate the output of :func:`extract_events` by ``window_start``, ``window_end`` and ``keys``.

    A window accepts late events until the latest ``tracked_at`` has passed its end by ``lateness``;
    it is then evicted from the state store.

    Spark's watermark starts at the Unix epoch and would drop older windows even from the first batch.
    The watermark is therefore applied to a window close time clamped to just after the epoch.
    """
    with_event_time = events.withColumn("_event_time", F.col("tracked_at"))
    watermarked = with_event_time.withWatermark(
        "_event_time", format_interval(lateness)
    )
    # Spark identifies the watermark column by this metadata.
    watermark_metadata = watermarked.schema["_event_time"].metadata
    window = F.window(
        "timestamp", format_interval(window_size), format_interval(slide or window_size)
    )
    bounds = (
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.greatest("window.end", F.lit(EPOCH + SECOND)).alias(
            "_closes_at", metadata=watermark_metadata
        ),
    )
    windowed = watermarked.withColumn("window", window).select(*bounds, *events.columns)
    return (
        windowed.groupBy("window_start", "window_end", "_closes_at", *keys)
        .agg(*aggregations)
        .drop("_closes_at")
    )


def extract_builds(
    messages: DataFrame, max_clock_lead: timedelta | None = None
) -> DataFrame:
    """Return build events with the fields needed for live health metrics."""
    return extract_events(
        messages, BUILD, [*DEVICE_KEY, "success", "duration_seconds"], max_clock_lead
    )


def aggregate_minute_build_health(
    builds: DataFrame,
    keys: Sequence[Column | str] = DEVICE_KEY,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute build count, successes and mean duration per minute and device."""
    return aggregate_windows(builds, keys, build_health(), MINUTE, lateness=lateness)


def compute_sliding_flake_rate(
    messages: DataFrame,
    window_size: timedelta = FLAKE_WINDOW,
    slide: timedelta = FLAKE_SLIDE,
    lateness: timedelta = ALLOWED_LATENESS,
    max_clock_lead: timedelta | None = None,
) -> DataFrame:
    """Compute the flake rate per suite and platform over sliding windows."""
    runs = extract_events(
        messages, TEST_RUN, ["suite", "platform", "flaky"], max_clock_lead
    )
    aggregations = [
        F.count("*").alias("total_runs"),
        F.count_if("flaky").alias("flaky_runs"),
        share("flaky").alias("flake_rate"),
    ]
    return aggregate_windows(
        runs, ["suite", "platform"], aggregations, window_size, slide, lateness
    ).drop("window_end")


class WindowTable:
    """Persist the latest aggregates for every window of a stream, including open windows, under ``path``."""

    def __init__(self, totals: DataFrame, keys: Sequence[str], path: str):
        self._totals = totals
        self._checkpoint = f"{path}/checkpoint"
        self._revisions = BatchLog(
            totals.sparkSession,
            f"{path}/totals",
            totals.schema,
            ["window_start", *keys],
        )

    def start(self, every: Trigger = LIVE_TRIGGER) -> StreamingQuery:
        """Start writing the windows updated by each micro-batch."""
        return start_stream(
            self._totals,
            foreach_batch_sink(self._revisions.write),
            self._checkpoint,
            every,
            "update",
        )

    def read(self) -> DataFrame:
        """Return the latest aggregates written for each window."""
        return self._revisions.read()


@job
def stream_minute_build_health(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_clock_lead: timedelta | None = None,
) -> DataFrame:
    """Stream the log and compute each device's build count, success rate and mean duration per minute."""
    minute_health = aggregate_minute_build_health(
        extract_builds(get_message_log(data_dir).stream(spark), max_clock_lead)
    )
    table = WindowTable(
        minute_health, DEVICE_KEY, folder or new_folder_path(spark, "minute_health")
    )
    await_queries(table.start(AVAILABLE_NOW))
    return table.read()


@job
def stream_sliding_flake_rate(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_clock_lead: timedelta | None = None,
) -> DataFrame:
    """Compute the flake rate per suite and platform over 30-minute windows that slide every five minutes."""
    flake_rates = compute_sliding_flake_rate(
        get_message_log(data_dir).stream(spark), max_clock_lead=max_clock_lead
    )
    table = WindowTable(
        flake_rates,
        ["suite", "platform"],
        folder or new_folder_path(spark, "flake_rate"),
    )
    await_queries(table.start(AVAILABLE_NOW))
    return table.read()
