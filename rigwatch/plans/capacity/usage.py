"""Device utilization. An event's timestamp marks the end of its run, so the start is derived from the duration."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.defaults import HISTORY_START, TODAY
from rigwatch.functions.rates import sum_where
from rigwatch.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    SECOND,
    floor_divide,
    to_micros,
    start_of_day,
    utc_date,
)
from rigwatch.operators.running import count_burst_rows, is_in_dense_burst, time_slice
from rigwatch.registry import job
from rigwatch.schema import BUILD, DEVICE_KEY, TEST_RUN
from rigwatch.sources.dataset import fleet_events

# Exceeds the full supported date range, but does not overflow when converted to microseconds.
_MAX_DURATION_SECONDS = 1e12
_WAITING = "waiting"


def compute_peak_concurrency(events: DataFrame, first: date, last: date) -> DataFrame:
    """Return the peak number of concurrent runs per device and date, and when it was first reached.

    Uses a sweep line: each run contributes +1 at its start and -1 at its end. The deltas are summed
    per time slice in parallel, then the daily peak is derived from each slice's peak and net change.
    """
    daily_keys = [*DEVICE_KEY, "run_date"]
    endpoints = F.array(
        F.struct(
            F.timestamp_micros("start").alias("instant"), F.lit(1).alias("change")
        ),
        F.struct(F.timestamp_micros("end").alias("instant"), F.lit(-1).alias("change")),
    )
    # Drop endpoints at the end of the day: they cannot affect its peak, and the date can then be derived from the timestamp.
    deltas = (
        _split_into_periods(_extract_run_intervals(events), DAY, first, last)
        .select(F.inline(endpoints), *DEVICE_KEY, "period_start")
        .where(F.unix_micros("instant") < F.col("period_start") + to_micros(DAY))
        .drop("period_start")
    )

    # Ends sort before starts at the same timestamp, so the running sum never overcounts concurrency.
    slice_window = Window.partitionBy(*DEVICE_KEY, "slice").orderBy("instant", "change")
    level = F.sum("change").over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
    levels = _repartition_by_slice(deltas).withColumn("level", level)
    slice_peaks = _aggregate_peaks(levels, [*DEVICE_KEY, "slice"]).withColumn(
        "run_date", utc_date("instant")
    )
    level_at_start = F.sum("change").over(
        Window.partitionBy(*daily_keys).orderBy("instant")
    ) - F.col("change")
    daily_peaks = _aggregate_peaks(
        slice_peaks.withColumn("level", level_at_start + F.col("level")), daily_keys
    )
    return daily_peaks.select(
        *daily_keys,
        F.col("level").alias("peak_runs"),
        F.col("instant").alias("peak_at")
    )


def compute_hourly_usage(events: DataFrame, first: date, last: date) -> DataFrame:
    """Return build, test and build queue time in seconds per device and hour."""
    start = F.col("start")
    queue_micros = F.when(
        (F.col("event_type") == BUILD) & (F.col("queue_seconds") > 0),
        _to_rounded_micros("queue_seconds"),
    )
    activities = F.array(
        F.struct(F.col("event_type").alias("activity"), "start", "end"),
        F.struct(
            F.lit(_WAITING).alias("activity"),
            (start - queue_micros.otherwise(0)).alias("start"),
            start.alias("end"),
        ),
    )
    intervals = _split_into_periods(
        _extract_run_intervals(events).select(*DEVICE_KEY, F.inline(activities)),
        HOUR,
        first,
        last,
    )
    metrics = {
        "build_seconds": BUILD,
        "test_seconds": TEST_RUN,
        "waiting_seconds": _WAITING,
    }
    return (
        intervals.withColumn(
            "seconds", (F.col("end") - F.col("start")) / to_micros(SECOND)
        )
        .groupBy(*DEVICE_KEY, F.timestamp_micros("period_start").alias("hour_start"))
        .agg(
            *(
                sum_where(F.col("activity") == activity, "seconds").alias(name)
                for name, activity in metrics.items()
            )
        )
    )


def _extract_run_intervals(events: DataFrame) -> DataFrame:
    """Return builds and test runs with their ``start`` and ``end`` in epoch microseconds."""
    is_run = F.col("event_type").isin(BUILD, TEST_RUN)
    runs = events.where(
        is_run & F.isnotnull("timestamp") & (F.col("duration_seconds") > 0)
    )
    end = F.unix_micros("timestamp")
    return runs.withColumns(
        {"start": end - _to_rounded_micros("duration_seconds"), "end": end}
    )


def _to_rounded_micros(seconds_col: str) -> Column:
    """Convert positive seconds to microseconds, rounded to the nearest millisecond."""
    return (
        F.floor(F.least(seconds_col, F.lit(_MAX_DURATION_SECONDS)) * 1000 + 0.5) * 1000
    )


def _split_into_periods(
    intervals: DataFrame, period: timedelta, first: date, last: date
) -> DataFrame:
    """Clip ``[start, end)`` intervals to the date range and split them into one row per overlapping period."""
    step = to_micros(period)
    clipped = _clip_intervals(
        intervals,
        F.lit(to_micros(start_of_day(first) - EPOCH)),
        F.lit(to_micros(start_of_day(last + DAY) - EPOCH)),
    )
    period_starts = F.sequence(
        floor_divide(F.col("start"), step) * step,
        F.col("end") - 1,
        F.lit(step).cast("bigint"),
    )
    exploded = clipped.where(F.col("start") < F.col("end")).withColumn(
        "period_start", F.explode(period_starts)
    )
    return _clip_intervals(
        exploded, F.col("period_start"), F.col("period_start") + step
    )


def _clip_intervals(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
    return intervals.withColumns(
        {"start": F.greatest("start", start), "end": F.least("end", end)}
    )


def _repartition_by_slice(deltas: DataFrame) -> DataFrame:
    """Add a time ``slice`` column to the deltas and repartition by device and slice.

    Pre-aggregating deltas per timestamp adds a shuffle, so it is done only where a slice could become too large.
    """
    bursts = count_burst_rows(deltas, "instant")
    is_dense = is_in_dense_burst("instant", bursts)
    slice_id = time_slice(deltas, "instant", bursts=bursts)
    preaggregated = (
        deltas.where(is_dense)
        .groupBy("instant", *DEVICE_KEY)
        .agg(F.sum("change").alias("change"))
    )
    combined = deltas.where(~is_dense).unionByName(preaggregated)
    # Set the partition count explicitly: these rows compress well, so AQE coalescing would give each task more to sort.
    num_partitions = int(deltas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return combined.repartition(num_partitions, *DEVICE_KEY, slice_id).withColumn(
        "slice", slice_id
    )


def _aggregate_peaks(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's net ``change``, maximum ``level`` and earliest ``instant`` at that level."""
    first_peak_ts = F.max_by("instant", F.struct("level", -F.unix_micros("instant")))
    return levels.groupBy(*keys).agg(
        F.sum("change").alias("change"),
        F.max("level").alias("level"),
        first_peak_ts.alias("instant"),
    )


@job
def farm_peak_concurrency(
    spark: SparkSession, data_dir: str, first: date = HISTORY_START, last: date = TODAY
) -> DataFrame:
    """Report the daily peak number of concurrent runs for each device type."""
    return compute_peak_concurrency(fleet_events(spark, data_dir), first, last)


@job
def hourly_device_time(
    spark: SparkSession, data_dir: str, first: date = HISTORY_START, last: date = TODAY
) -> DataFrame:
    """Allocate build, test and queue time to the hours in which it was spent."""
    return compute_hourly_usage(fleet_events(spark, data_dir), first, last)
