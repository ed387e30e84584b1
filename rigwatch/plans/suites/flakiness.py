"""Flakiness analyses: trends, confidence bounds, unflagged flakes and wasted device time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import LEADERBOARD_ROWS, TODAY, WEEK_DAYS
from rigwatch.functions.columns import alias_columns
from rigwatch.functions.rates import (
    round_for_comparison,
    is_true,
    sum_or_zero,
    sum_where,
    wilson_lower_bound,
)
from rigwatch.operators.joins import prepare_lookup, union_tables
from rigwatch.operators.ranking import (
    nulls_last,
    get_top_rows_per_group,
    with_row_number,
)
from rigwatch.operators.running import running_max, time_slice, with_running_aggregates
from rigwatch.plans.suites.periods import filter_last_two_periods
from rigwatch.plans.warehouse.marts import suite_flakiness
from rigwatch.plans.warehouse.staging import read_staged_runs
from rigwatch.registry import job
from rigwatch.schema import EVENT_COLUMNS, SUITE_DEVICE_KEY, TEST_RUN
from rigwatch.sources.dataset import fleet_events
from rigwatch.workspace import eager_checkpoint

_SERIES_KEY = ("build_event_id", "suite")


def compute_flake_trends(
    runs: DataFrame, today: date, days: int = WEEK_DAYS
) -> DataFrame:
    """Compute the flake rate per suite and device for the last two periods, and its ``movement`` between them."""
    is_recent = F.col("is_recent")
    is_flaky = F.col("flaky")
    recent_runs = F.count_if(is_recent)
    earlier_runs = F.count_if(~is_recent)
    recent_flaky = F.count_if(is_recent & is_flaky)
    earlier_flaky = F.count_if(~is_recent & is_flaky)
    # Cross-multiply as decimals so the comparison stays exact for counts in the billions.
    change = (
        recent_flaky.cast("decimal(18,0)") * earlier_runs
        - earlier_flaky.cast("decimal(18,0)") * recent_runs
    )
    movement = (
        F.when(earlier_runs == 0, "new")
        .when(recent_runs == 0, "gone")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("flat")
    )
    return (
        filter_last_two_periods(runs, today, days)
        .groupBy(*SUITE_DEVICE_KEY)
        .agg(
            recent_runs.alias("recent_runs"),
            earlier_runs.alias("earlier_runs"),
            F.try_divide(recent_flaky, recent_runs).alias("recent_rate"),
            F.try_divide(earlier_flaky, earlier_runs).alias("earlier_rate"),
            movement.alias("movement"),
        )
    )


def rank_by_flake_lower_bound(
    test_mart: DataFrame, limit: int = LEADERBOARD_ROWS
) -> DataFrame:
    """Return the top test mart rows per platform, ranked by the 95% Wilson lower bound of the flake rate."""
    flaky_runs = F.col("flaky_runs_7d")
    total_runs = F.col("total_runs_7d")
    with_bounds = test_mart.where(flaky_runs > 0).withColumn(
        "lower_bound", wilson_lower_bound(flaky_runs, total_runs)
    )
    order_by = [
        round_for_comparison("lower_bound").desc(),
        *nulls_last("suite", "hardware"),
    ]
    top_rows = get_top_rows_per_group(with_bounds, ["platform"], order_by, limit)
    return top_rows.select(
        "platform",
        "position",
        "suite",
        "hardware",
        flaky_runs,
        total_runs,
        "lower_bound",
    )


def count_outcome_flips(events: DataFrame) -> DataFrame:
    """Count how often each suite's outcome changed between runs on the same build.

    A series is one suite's runs on one build, with exact duplicates counted once. It flips if and only
    if it has both outcomes, which can be checked without sorting, so only those few series are sorted.
    """
    runs = events.where(F.col("event_type") == TEST_RUN).dropna(
        subset=[*_SERIES_KEY, "timestamp", "passed"]
    )
    run_struct = F.struct(
        *(name for name in EVENT_COLUMNS if name not in ("event_type", *_SERIES_KEY))
    )
    series = runs.groupBy(*_SERIES_KEY).agg(
        (F.min(run_struct) != F.max(run_struct)).alias("rerun"),
        (F.min("passed") != F.max("passed")).alias("flips"),
        F.bool_or(is_true("flaky")).alias("flagged"),
    )
    count_exprs = {
        "series_count": F.count("*"),
        "rerun_series": F.count_if("rerun"),
        "flipping_series": F.count_if("flips"),
        "unflagged_series": F.count_if(F.col("flips") & ~F.col("flagged")),
    }
    flipping_build_id = F.when(F.col("flips"), F.col("build_event_id")).alias(
        "build_event_id"
    )
    series_counts = eager_checkpoint(
        series.groupBy("suite", flipping_build_id).agg(*alias_columns(count_exprs))
    )
    flips = _find_flips(
        runs.join(
            prepare_lookup(series_counts.select(*_SERIES_KEY).dropna()),
            list(_SERIES_KEY),
            "left_semi",
        )
    )
    metric_cols = (
        "series_count",
        "rerun_series",
        "flipping_series",
        "flip_count",
        "unflagged_series",
    )
    return (
        union_tables(series_counts, flips)
        .groupBy("suite")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
    )


def _find_flips(runs: DataFrame) -> DataFrame:
    """Return one row per outcome change within a series. Failures sort first when timestamps tie."""
    order_by = ["timestamp", "passed"]
    outcomes = eager_checkpoint(runs.select(*_SERIES_KEY, *order_by).distinct())
    agg_exprs = {"previous": running_max(F.struct(*order_by))}
    with_previous = with_running_aggregates(
        outcomes,
        _SERIES_KEY,
        order_by,
        time_slice(outcomes, "timestamp"),
        agg_exprs,
        include_current=False,
    )
    return with_previous.where(F.col("previous.passed") != F.col("passed")).select(
        "suite", F.lit(1).alias("flip_count")
    )


def compute_wasted_time(runs: DataFrame) -> DataFrame:
    """Rank suite-device pairs by time lost to flaky or crashed runs, with the cumulative share of all lost time."""
    is_wasted = F.col("flaky") | F.col("crash_on_test")
    totals = (
        runs.where(F.col("duration_seconds") > 0)
        .groupBy(*SUITE_DEVICE_KEY)
        .agg(
            F.count_if(is_wasted).alias("wasted_runs"),
            sum_where(is_wasted, "duration_seconds").alias("wasted_seconds"),
            F.sum("duration_seconds").alias("total_seconds"),
        )
        .where(F.col("wasted_runs") > 0)
    )
    order_by = [F.round("wasted_seconds", 2).desc(), *nulls_last(*SUITE_DEVICE_KEY)]
    return with_row_number(totals, order_by, share_of="wasted_seconds")


@job
def flake_rate_movers(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = WEEK_DAYS
) -> DataFrame:
    """Show which suites became flaky this week and which were fixed."""
    return compute_flake_trends(read_staged_runs(spark, data_dir), today, days)


@job
def flaky_confidence_ranking(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    limit: int = LEADERBOARD_ROWS,
) -> DataFrame:
    """Rank each platform's flaky suites by Wilson lower bound, so that small samples do not dominate."""
    return rank_by_flake_lower_bound(
        suite_flakiness(read_staged_runs(spark, data_dir), today), limit
    )


@job
def rerun_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suites that both pass and fail on one build, whether or not their runner flagged them."""
    return count_outcome_flips(fleet_events(spark, data_dir))


@job
def wasted_test_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suite-device pairs by device time lost to flaky and crashed runs."""
    return compute_wasted_time(read_staged_runs(spark, data_dir))
