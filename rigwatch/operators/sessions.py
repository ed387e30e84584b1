"""Sessionize events by inactivity gap.

Events less than one gap apart always share a session, so callers first aggregate their events into
time slots no wider than the gap, and only the slots are sorted. Each group then has at most one
row per time slot, regardless of its event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions.times import period_index, shift_timestamp


def aggregate_time_slots(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    width: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Return one row per group and time ``slot`` with ``first_ts``, ``last_ts`` and any extra ``aggregates``."""
    return df.groupBy(*keys, period_index(ts_col, width).alias("slot")).agg(
        F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts"), *aggregates
    )


def with_session_start(
    slots: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to each slot. Inactivity longer than ``gap`` starts a new session."""
    window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    prev_event_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(
        F.col("first_ts") <= shift_timestamp(prev_event_ts, gap), F.lit(False)
    )
    with_starts = slots.withColumn(
        "session_start", F.when(~is_same_session, F.col("first_ts"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))
