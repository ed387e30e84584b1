"""UTC time arithmetic.

Spark's calendar functions depend on the session time zone. These helpers use epoch microseconds
instead, so results are consistent across sessions and daylight-saving transitions.
"""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_MAX_SCAN_RANGES = 16


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def floor_divide(dividend: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding towards negative infinity, without the precision loss of a double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(instant: Column | str, window_size: timedelta) -> Column:
    """Return the index, counted from the Unix epoch, of the tumbling window containing the timestamp."""
    return floor_divide(F.unix_micros(instant), to_micros(window_size))


def period_start(instant: Column | str, window_size: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp."""
    return F.timestamp_micros(
        period_index(instant, window_size) * to_micros(window_size)
    )


def period_end(instant: Column | str, window_size: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing the timestamp."""
    return F.timestamp_micros(
        (period_index(instant, window_size) + 1) * to_micros(window_size)
    )


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day, F.weekday(day))


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as UTC ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only when non-zero."""
    epoch_ntz = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch_ntz).cast(
        "string"
    )


def is_since_days_ago(instant: str, today: date, days: int) -> Column:
    """Check whether the timestamp falls on or after ``today - days``, including future dates."""
    return F.col(instant) >= start_of_day(today - days * DAY)


def is_between_dates(instant: str, start_date: date, end_date: date) -> Column:
    """Check whether the timestamp falls between ``start_date`` and ``end_date``, inclusive."""
    return (F.col(instant) >= start_of_day(start_date)) & (
        F.col(instant) < start_of_day(end_date + DAY)
    )


def is_on_days(instant: str, epoch_days: Collection[int | None]) -> Column:
    """Check whether the timestamp falls on one of the given epoch days; ``None`` matches a null timestamp.

    A predicate on a derived date does not support data skipping. The days are therefore also expressed as a
    few ranges on the stored column, split at the largest gaps, which the scan checks against file statistics.
    """
    null_predicate = F.isnull(instant) if None in epoch_days else F.lit(False)
    days = sorted(day for day in epoch_days if day is not None)
    if not days:
        return null_predicate

    def day_to_timestamp(day: int) -> Column:
        return F.timestamp_micros(F.lit(day * to_micros(DAY)))

    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SCAN_RANGES - 1]
    )
    bounds = [days[0], *(day for gap in largest_gaps for day in gap), days[-1]]
    range_predicates = [
        (F.col(instant) >= day_to_timestamp(first_day))
        & (F.col(instant) < day_to_timestamp(last_day + 1))
        for first_day, last_day in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(or_, range_predicates, null_predicate) & F.coalesce(
        period_index(instant, DAY).isin(days), F.lit(True)
    )
