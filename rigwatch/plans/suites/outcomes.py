"""Test outcome metrics aggregated by day, build and branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import MAIN_BRANCH
from rigwatch.functions.columns import alias_columns
from rigwatch.functions.rates import is_false, is_true
from rigwatch.operators.joins import prepare_lookup, null_safe_join
from rigwatch.operators.percentiles import exact_percentiles
from rigwatch.plans.warehouse.staging import read_staged_builds, read_staged_runs
from rigwatch.registry import job
from rigwatch.schema import SUITE_DEVICE_KEY
from rigwatch.workspace import eager_checkpoint

HEAVY_HITTER_MIN_SHARE = 0.005


def aggregate_daily_suite_metrics(runs: DataFrame) -> DataFrame:
    """Compute pass, flake and crash rates and the exact p95 duration per date, suite and platform."""
    keys = ["test_date", "suite", "platform"]
    rate_conditions = {
        "pass_rate": is_true("passed"),
        "flake_rate": is_true("flaky"),
        "crash_rate": is_true("crash_on_test"),
    }
    daily_stats = exact_percentiles(
        runs,
        keys,
        "duration_seconds",
        {"p95_duration_seconds": 0.95},
        rate_conditions,
        many_groups=True,
    )
    return daily_stats.select(
        *keys,
        F.col("row_count").alias("run_count"),
        *((F.col(name) / F.col("row_count")).alias(name) for name in rate_conditions),
        "p95_duration_seconds",
    )


def aggregate_outcomes_by_build(builds: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per build ID with its test run totals.

    Both sides are aggregated to one row per ID before the join, so duplicate builds cause no
    fan-out and soak-tested builds cause no skew.
    """
    distinct_builds = (
        builds.where(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(
            F.min("build_ts").alias("build_ts"),
            F.bool_or(is_true("success")).alias("build_succeeded"),
        )
    )
    count_exprs = {
        "test_runs": F.count("*"),
        "suite_count": F.count_distinct("suite"),
        "failed_runs": F.count_if(is_false("passed")),
        "flaky_runs": F.count_if("flaky"),
        "crashed_runs": F.count_if("crash_on_test"),
    }
    run_totals = runs.groupBy(F.col("build_event_id").alias("event_id")).agg(
        *alias_columns(count_exprs),
        F.sum("duration_seconds").alias("test_seconds"),
        F.max("test_ts").alias("last_test_ts"),
    )
    return distinct_builds.join(run_totals, "event_id", "left").fillna(
        0, list(count_exprs)
    )


def aggregate_outcomes_by_branch(
    builds: DataFrame, runs: DataFrame, main_branch: str = MAIN_BRANCH
) -> DataFrame:
    """Compare each suite's failure rate per branch with its main branch rate. Runs inherit their build's branch."""
    count_exprs = {
        "run_count": F.count("*"),
        "failed_runs": F.count_if(is_false("passed")),
        "flaky_runs": F.count_if("flaky"),
    }
    build_branches = builds.groupBy(F.col("event_id").alias("build_event_id")).agg(
        F.min("branch").alias("branch")
    )
    branch_stats = eager_checkpoint(
        runs.groupBy("build_event_id", "suite")
        .agg(*alias_columns(count_exprs))
        .join(build_branches, "build_event_id", "left")
        .groupBy("branch", "suite")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("failure_rate", F.col("failed_runs") / F.col("run_count"))
    )
    main_branch_rates = branch_stats.where(F.col("branch") == main_branch).select(
        "suite", F.col("failure_rate").alias("trunk_failure_rate")
    )
    return null_safe_join(
        branch_stats, prepare_lookup(main_branch_rates), ["suite"], "left"
    )


def find_failure_heavy_hitters(
    runs: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the suite/device pairs that account for at least ``min_share`` of all failed runs.

    Failures are partially aggregated before the shuffle, so exact counts cost about as much as a sketch.
    """
    failure_counts = eager_checkpoint(
        runs.where(~F.col("passed"))
        .groupBy(*SUITE_DEVICE_KEY)
        .agg(F.count("*").alias("failed_runs"))
    )
    counts_with_total = failure_counts.withColumn(
        "all_failed_runs", failure_counts.agg(F.sum("failed_runs")).scalar()
    )
    return counts_with_total.where(
        F.col("failed_runs") / F.col("all_failed_runs") >= min_share
    )


@job
def daily_suite_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suite's daily pass, flake and crash rates and p95 duration per platform."""
    return aggregate_daily_suite_metrics(read_staged_runs(spark, data_dir))


@job
def build_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test run results into one row per build."""
    return aggregate_outcomes_by_build(
        read_staged_builds(spark, data_dir), read_staged_runs(spark, data_dir)
    )


@job
def branch_test_health(
    spark: SparkSession, data_dir: str, main_branch: str = MAIN_BRANCH
) -> DataFrame:
    """Show which suites fail more often on a branch than on the main branch."""
    return aggregate_outcomes_by_branch(
        read_staged_builds(spark, data_dir),
        read_staged_runs(spark, data_dir),
        main_branch,
    )


@job
def approx_heavy_failing_suites(
    spark: SparkSession, data_dir: str, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the suite/device pairs that cause a large share of all test failures."""
    return find_failure_heavy_hitters(read_staged_runs(spark, data_dir), min_share)
