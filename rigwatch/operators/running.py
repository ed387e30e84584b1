"""Running sums, minimums and maximums over ordered groups of any size.

A plain window sorts each group in one task. Here each group is split into consecutive slices that are
scanned in parallel; one summary row per slice then propagates the aggregates across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions.columns import alias_columns
from rigwatch.functions.times import SECOND, floor_divide, to_micros, period_start

_SLICE_DURATION = timedelta(minutes=5)
_NUMBERS_PER_SLICE = 16_384
_BURST_ROW_THRESHOLD = 100_000


@dataclass(frozen=True)
class Running:
    """A running aggregate: its input column, aggregate function, and function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc

    def from_the_end(self) -> "Running":
        """Return a copy that aggregates over following rows instead of preceding rows."""
        return replace(self, direction=F.desc)

    def over(
        self,
        value: Column,
        keys: Sequence[str],
        order_by: Sequence[str],
        include_current: bool,
    ) -> Column:
        """Apply the aggregate to ``value`` as a plain window function."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        )


def running_sum(value: Column) -> Running:
    """Define a running sum, which is 0 before the first non-null value."""
    return Running(
        value, F.sum, lambda acc, x: F.coalesce(acc, F.lit(0)) + F.coalesce(x, F.lit(0))
    )


def running_max(value: Column) -> Running:
    """Define a running maximum that ignores nulls. A struct with a timestamp first yields the latest record."""
    return Running(value, F.max, F.greatest)


def running_min(value: Column) -> Running:
    """Define a running minimum that ignores nulls."""
    return Running(value, F.min, F.least)


def count_burst_rows(
    events: DataFrame, ts_col: str, burst_threshold: int = _BURST_ROW_THRESHOLD
) -> dict[int, int]:
    """Return the row count of each burst, keyed by its start time in epoch microseconds.

    A burst is a five-minute interval with more than ``burst_threshold`` rows, regardless of table size,
    so at most one row per interval is collected to the driver.
    """
    row_counts = events.groupBy(
        F.unix_micros(period_start(ts_col, _SLICE_DURATION))
    ).count()
    return dict(row_counts.where(F.col("count") > burst_threshold).collect())


def time_slice(
    events: DataFrame,
    ts_col: str,
    burst_threshold: int = _BURST_ROW_THRESHOLD,
    *,
    bursts: Mapping[int, int] | None = None,
) -> Column:
    """Return a slice key for time-ordered rows: five minutes wide, or one second during bursts in ``events``.

    Pass an existing :func:`count_burst_rows` result as ``bursts`` to avoid a scan. Pre-aggregate rows by timestamp,
    at least where :func:`is_in_dense_burst` is true, so a one-second slice has at most a million rows.
    """
    if bursts is None:
        bursts = count_burst_rows(events, ts_col, burst_threshold)
    slice_start = period_start(ts_col, _SLICE_DURATION)
    return F.when(
        F.unix_micros(slice_start).isin(list(bursts)), period_start(ts_col, SECOND)
    ).otherwise(slice_start)


def is_in_dense_burst(ts_col: str, bursts: Mapping[int, int]) -> Column:
    """Check whether the timestamp falls in a burst with more rows than there are microseconds in a second."""
    dense_burst_starts = [
        start for start, row_count in bursts.items() if row_count > to_micros(SECOND)
    ]
    return F.unix_micros(period_start(ts_col, _SLICE_DURATION)).isin(dense_burst_starts)


def sequence_slice(sequence_col: str) -> Column:
    """Return a slice key for rows ordered by an integer unique within its group, such as an offset or a rank."""
    return floor_divide(F.col(sequence_col), _NUMBERS_PER_SLICE)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_key: Column,
    aggregates: Mapping[str, Running],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add running ``aggregates``, partitioned by ``keys`` and ordered by ``order_by``.

    ``slice_key`` must be non-null and non-decreasing in ``order_by``. It controls how much of a
    group one task processes and has no effect on the result. ``df`` is read twice, so checkpoint it
    first if it is expensive to compute.
    """
    sliced = df.withColumn("_slice", F.struct(*keys, slice_key.alias("_number")))
    group_keys = [f"_slice.{key}" for key in keys]
    summary_cols = {}
    carry_cols = {}
    local_cols = {}
    combined_cols = {}
    for name, spec in aggregates.items():
        summary_cols[name] = spec.aggregate(spec.value)
        carry_cols[f"_carried_{name}"] = spec.over(
            F.col(name), group_keys, ["_slice._number"], include_current=False
        )
        local_cols[name] = spec.over(spec.value, ["_slice"], order_by, include_current)
        combined_cols[name] = spec.combine(F.col(f"_carried_{name}"), F.col(name))

    carryover = (
        sliced.groupBy("_slice")
        .agg(*alias_columns(summary_cols))
        .select("_slice", *alias_columns(carry_cols))
    )
    partials = sliced.withColumns(local_cols).join(carryover, "_slice", "left")
    return partials.withColumns(combined_cols).drop("_slice", *carry_cols)
