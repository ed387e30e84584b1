"""Duration baselines and regression detection for passing test runs."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import TODAY, WEEK_DAYS
from rigwatch.functions.rates import round_for_comparison, weighted_stddev
from rigwatch.operators.joins import null_safe_join, with_join_hint, union_tables
from rigwatch.operators.percentiles import exact_percentiles
from rigwatch.plans.suites.periods import filter_last_two_periods
from rigwatch.plans.warehouse.staging import read_staged_runs
from rigwatch.registry import job
from rigwatch.schema import SUITE_DEVICE_KEY
from rigwatch.workspace import eager_checkpoint

# Prevents floating-point error from dropping a run that lies exactly on a clipping bound.
_CLIP_TOLERANCE_SECONDS = 1e-6


def compute_duration_changes(
    runs: DataFrame,
    today: date,
    days: int = WEEK_DAYS,
    min_runs: int = 3,
    regression_threshold: float = 1.2,
) -> DataFrame:
    """Compute the median passing duration per suite and device for the last two periods, and their ratio."""
    passing_runs = filter_last_two_periods(_filter_passing_runs(runs), today, days)
    medians = exact_percentiles(
        passing_runs,
        [*SUITE_DEVICE_KEY, "is_recent"],
        "duration_seconds",
        {"median": 0.5},
    )

    def get_period_metric(metric: str, is_recent: bool) -> Column:
        return F.max(F.when(F.col("is_recent") == is_recent, F.col(metric)))

    period_stats = medians.groupBy(*SUITE_DEVICE_KEY).agg(
        get_period_metric("row_count", True).alias("recent_runs"),
        get_period_metric("row_count", False).alias("earlier_runs"),
        get_period_metric("median", True).alias("recent_median"),
        get_period_metric("median", False).alias("earlier_median"),
    )
    return (
        period_stats.where(
            (F.col("recent_runs") >= min_runs) & (F.col("earlier_runs") >= min_runs)
        )
        .withColumn("slowdown", F.col("recent_median") / F.col("earlier_median"))
        .withColumn(
            "regressed", round_for_comparison("slowdown") >= regression_threshold
        )
    )


def compute_clipped_baselines(
    runs: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute a baseline duration and timeout per suite and device using sigma clipping.

    Each iteration drops runs more than ``num_stddevs`` standard deviations from their group's mean.
    Iterations operate on a histogram, and a group exits the loop once it has no outliers left.
    """
    duration = F.col("duration_seconds")
    histogram = eager_checkpoint(
        _filter_passing_runs(runs)
        .groupBy(*SUITE_DEVICE_KEY, duration)
        .agg(F.count("*").alias("runs"))
    )
    inliers = histogram.withColumns(
        {
            "run_count": F.lit(None).cast("bigint"),
            "low": F.lit(0.0),
            "high": F.lit(math.inf),
        }
    )
    results = []
    for iteration in range(max_iterations + 1):
        group_stats = eager_checkpoint(
            _compute_clip_bounds(inliers, num_stddevs).withColumn(
                "rounds", F.lit(iteration)
            )
        )
        should_continue = F.col("drops_runs") & (iteration < max_iterations)
        results.append(group_stats.where(~should_continue))
        active_groups = group_stats.where(should_continue).select(
            *SUITE_DEVICE_KEY, "run_count", "low", "high"
        )
        if active_groups.isEmpty():
            break
        with_bounds = null_safe_join(
            histogram, with_join_hint(active_groups), SUITE_DEVICE_KEY
        )
        inliers = with_bounds.where(duration.between(F.col("low"), F.col("high")))
    metric_cols = (
        "run_count",
        "kept_runs",
        "rounds",
        "baseline_seconds",
        "timeout_seconds",
    )
    return union_tables(*results).select(*SUITE_DEVICE_KEY, *metric_cols)


def _compute_clip_bounds(inliers: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each group's statistics and the tightened ``low`` and ``high`` bounds for the next iteration."""
    duration = F.col("duration_seconds")
    runs = F.col("runs")
    mean = F.sum(duration * runs) / F.sum(runs)
    has_variance = F.min(duration) < F.max(duration)
    margin = F.when(
        has_variance, num_stddevs * weighted_stddev(duration, runs)
    ).otherwise(0.0)
    low = mean - margin - _CLIP_TOLERANCE_SECONDS
    high = mean + margin + _CLIP_TOLERANCE_SECONDS
    return inliers.groupBy(*SUITE_DEVICE_KEY).agg(
        F.coalesce(F.max("run_count"), F.sum(runs)).alias("run_count"),
        F.sum(runs).alias("kept_runs"),
        mean.alias("baseline_seconds"),
        (mean + margin).alias("timeout_seconds"),
        F.greatest(F.max("low"), low).alias("low"),
        F.least(F.min("high"), high).alias("high"),
        (has_variance & ((F.min(duration) < low) | (F.max(duration) > high))).alias(
            "drops_runs"
        ),
    )


def _filter_passing_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("passed") & (F.col("duration_seconds") > 0))


@job
def suite_duration_regressions(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = WEEK_DAYS
) -> DataFrame:
    """Find suites that became slower on a device this week."""
    return compute_duration_changes(read_staged_runs(spark, data_dir), today, days)


@job
def clipped_duration_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline duration and timeout per suite and device, excluding outliers."""
    return compute_clipped_baselines(read_staged_runs(spark, data_dir))
