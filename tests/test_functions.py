"""Edge case tests for column expressions."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from rigwatch.functions import rates, times
from rigwatch.functions.hashes import live_key, names_one_device
from tests.builders import at, utc
from tests.comparison import collect_rows


def evaluate(spark, column_fn, *inputs):
    """Evaluate a column function on each literal input, unpacking tuples into multiple arguments."""
    exprs = [
        column_fn(*map(F.lit, value if isinstance(value, tuple) else [value]))
        for value in inputs
    ]
    return list(
        collect_rows(
            spark.range(1).select(*(expr.alias(str(i)) for i, expr in enumerate(exprs)))
        )[0]
    )


def test_health_band_lower_bounds_are_inclusive(spark):
    assert evaluate(spark, rates.health_band, 0.95, 0.9499, 0.85, 0.8499) == [
        "good",
        "warn",
        "warn",
        "bad",
    ]


def test_wilson_lower_bound_penalizes_small_samples(spark):
    assert evaluate(
        spark, rates.wilson_lower_bound, (1, 1), (50, 100)
    ) == pytest.approx([0.20654, 0.40383], abs=1e-5)


def test_ratio_is_zero_for_non_positive_denominator(spark):
    assert evaluate(spark, rates.ratio, (1, 4), (1, 0), (1, -1)) == [0.25, 0.0, 0.0]


def test_live_keys(spark):
    assert evaluate(spark, live_key, ("alpha", None)) == [
        "live:build_health:alpha:None"
    ]
    keys = [
        "live:build_health::",
        "live:build_health:a",
        "live:build_health:a:b:c",
        "live:build_health_old:a:b",
    ]
    assert evaluate(spark, names_one_device, *keys) == [True, False, False, False]


def test_time_arithmetic_uses_utc_before_epoch_and_across_dst(spark):
    pre_epoch = utc("1969-12-31 23:59:59.999999")
    dst_transition = utc("2026-03-08 02:30:00")
    assert evaluate(spark, times.utc_date, pre_epoch, dst_transition) == [
        date(1969, 12, 31),
        date(2026, 3, 8),
    ]
    assert evaluate(spark, times.utc_text, dst_transition) == ["2026-03-08 02:30:00"]
    assert evaluate(
        spark, lambda ts: times.period_start(ts, times.HOUR), pre_epoch
    ) == [at("1969-12-31 23:00")]
    assert evaluate(
        spark, lambda ts: times.shift_timestamp(ts, times.DAY), dst_transition
    ) == [at("2026-03-09 02:30")]


@pytest.mark.parametrize("count", [0, 1, 5, 60])
def test_is_on_days_matches_exactly_the_given_days(spark, count):
    days = set(random.Random(count).sample([None, *range(-50, 150)], count))
    calendar_df = spark.range(-50, 151).select(F.nullif("id", F.lit(150)).alias("day"))
    timestamps_df = calendar_df.withColumn(
        "time", F.timestamp_seconds(F.col("day") * 86400 + F.pmod("day", 2) * 86399)
    )
    assert {
        day
        for (day,) in collect_rows(
            timestamps_df.where(times.is_on_days("time", days)), "day"
        )
    } == days
    assert timestamps_df.where(times.is_on_days("time", {None})).count() == 1
