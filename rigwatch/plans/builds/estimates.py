"""Low-cost approximate metrics for long histories, using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import WEEK_DAYS
from rigwatch.functions.rates import share
from rigwatch.functions.times import week_start
from rigwatch.operators.sketches import aggregate_in_two_stages
from rigwatch.operators.trailing import explode_trailing_window
from rigwatch.plans.warehouse.names import MART_SCHEMA
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.registry import job
from rigwatch.sources.catalog import Schema

SKETCH_TABLE = "daily_duration_sketches"

# Respective errors: at most 0.1% rank error, about 0.4% rank error, and 0.8% relative standard error of the count.
_PERCENTILE_ACCURACY = 1000
_KLL_SIZE = 800
_THETA_LOG_ENTRIES = 14

_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def approximate_build_health(builds: DataFrame) -> DataFrame:
    """Compute the build mart in a single shuffle, with exact counts and rates and an approximate p95."""
    return builds.groupBy("build_date", "platform").agg(
        F.count("*").alias("build_count"),
        share("success").alias("success_rate"),
        F.percentile_approx("duration_seconds", 0.95, _PERCENTILE_ACCURACY).alias(
            "p95_duration_seconds"
        ),
    )


def daily_duration_sketches(builds: DataFrame) -> DataFrame:
    """Create one mergeable KLL sketch of build durations per date and platform, each at most about 20 kB."""
    valid_builds = builds.dropna(subset=["build_ts", "duration_seconds"])
    sketch = F.kll_sketch_agg_double("duration_seconds", _KLL_SIZE)
    aggregates = {
        "build_count": (F.count("*"), F.sum),
        "sketch": (sketch, _merge_kll_sketches),
    }
    return aggregate_in_two_stages(valid_builds, ["build_date", "platform"], aggregates)


def estimate_weekly_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate weekly duration quantiles per platform using only the daily sketches."""
    weekly_sketches = sketches.groupBy(
        week_start("build_date").alias("week_start"), "platform"
    ).agg(
        F.sum("build_count").alias("build_count"),
        _merge_kll_sketches("sketch").alias("sketch"),
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return weekly_sketches.withColumns(quantiles).drop("sketch")


def estimate_trailing_activity(builds: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Estimate distinct commits and branches per platform over each build date and the preceding ``days`` days.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect the
    estimate. Spark's mergeable HyperLogLog sketches do not have this property.
    """
    keys = ["platform", "build_date"]
    distinct_count_cols = {"active_commits": "commit_sha", "active_branches": "branch"}
    sketches = {
        name: (
            F.theta_sketch_agg(F.nullif(column, F.lit("")), _THETA_LOG_ENTRIES),
            _merge_theta_sketches,
        )
        for name, column in distinct_count_cols.items()
    }
    valid_builds = builds.where(F.isnotnull("build_ts"))
    daily_sketches = aggregate_in_two_stages(
        valid_builds, keys, {"build_count": (F.count("*"), F.sum), **sketches}
    )
    trailing_stats = (
        explode_trailing_window(daily_sketches, "build_date", days)
        .groupBy(*keys)
        .agg(
            F.min("days_ago").alias("days_since_build"),
            F.sum("build_count").alias("build_count"),
            *(
                F.theta_sketch_estimate(_merge_theta_sketches(name)).alias(name)
                for name in distinct_count_cols
            ),
        )
    )
    return trailing_stats.where(F.col("days_since_build") == 0).drop("days_since_build")


def _merge_kll_sketches(sketch: str) -> Column:
    return F.kll_merge_agg_double(sketch, _KLL_SIZE)


def _merge_theta_sketches(sketch: str) -> Column:
    return F.theta_union_agg(sketch, _THETA_LOG_ENTRIES)


@job
def approx_daily_build_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the build mart with an approximate p95, for when the exact percentile is too expensive."""
    return approximate_build_health(read_staged_builds(spark, data_dir))


@job
def approx_weekly_duration_quantiles(
    spark: SparkSession, data_dir: str, schema: str = MART_SCHEMA
) -> DataFrame:
    """Store compact daily sketches of build durations and estimate weekly percentiles from them."""
    sketches = daily_duration_sketches(read_staged_builds(spark, data_dir))
    return estimate_weekly_quantiles(
        Schema(spark, schema).replace_table(SKETCH_TABLE, sketches)
    )


@job
def approx_active_commits(
    spark: SparkSession, data_dir: str, days: int = WEEK_DAYS
) -> DataFrame:
    """Estimate how many commits and branches each platform built over a trailing week."""
    return estimate_trailing_activity(read_staged_builds(spark, data_dir), days)
