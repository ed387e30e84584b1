"""Branch and commit status: breakages, recovery times and release readiness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.rates import is_true
from rigwatch.functions.times import seconds_between
from rigwatch.operators.running import (
    running_max,
    running_min,
    time_slice,
    with_running_aggregates,
)
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY

_BRANCH_DEVICE_KEYS = ("branch", *DEVICE_KEY)


def find_breakages(builds: DataFrame) -> DataFrame:
    """Return each streak of failed builds per branch and device, with its recovery time.

    A timestamp is green only if all its builds succeeded. Failing timestamps that share the same
    next green timestamp form one streak.
    """
    failure_counts = (
        builds.dropna(subset=["build_ts", *_BRANCH_DEVICE_KEYS])
        .groupBy(*_BRANCH_DEVICE_KEYS, "build_ts")
        .agg(F.count_if(~is_true("success")).alias("failures"))
    )
    next_green = {
        "recovered_at": running_min(
            F.when(F.col("failures") == 0, F.col("build_ts"))
        ).from_the_end()
    }
    with_recovery = with_running_aggregates(
        failure_counts,
        _BRANCH_DEVICE_KEYS,
        ["build_ts"],
        time_slice(builds, "build_ts"),
        next_green,
    )
    streaks = (
        with_recovery.where(F.col("failures") > 0)
        .groupBy(*_BRANCH_DEVICE_KEYS, "recovered_at")
        .agg(
            F.min("build_ts").alias("broken_at"),
            F.max("build_ts").alias("last_failure_at"),
            F.sum("failures").alias("failed_builds"),
        )
    )
    recovery_seconds = seconds_between("broken_at", "recovered_at").alias(
        "recovery_seconds"
    )
    return streaks.select(
        *_BRANCH_DEVICE_KEYS,
        "broken_at",
        "last_failure_at",
        "failed_builds",
        "recovered_at",
        recovery_seconds,
    )


def find_last_green_builds(builds: DataFrame) -> DataFrame:
    """Match each distinct failed build to the latest strictly earlier success on its branch and device."""
    # Successes with the same timestamp collapse to one row. Distinct failures stay separate and sort before that row.
    is_green = is_true("success")
    failure_key = F.when(~is_green, F.struct("event_id", "commit_sha"))
    deduplicated = (
        builds.dropna(subset=["build_ts", "commit_sha", *_BRANCH_DEVICE_KEYS])
        .groupBy(
            *_BRANCH_DEVICE_KEYS,
            "build_ts",
            is_green.alias("is_green"),
            failure_key.alias("failure"),
        )
        .agg(F.min("commit_sha").alias("commit_sha"))
    )
    last_green = {
        "green": running_max(
            F.when(F.col("is_green"), F.struct("build_ts", "commit_sha"))
        )
    }
    slice_key = time_slice(builds, "build_ts")
    with_last_green = with_running_aggregates(
        deduplicated,
        _BRANCH_DEVICE_KEYS,
        ["build_ts", "is_green"],
        slice_key,
        last_green,
    )
    return with_last_green.where(~F.col("is_green")).select(
        "failure.event_id",
        "build_ts",
        *_BRANCH_DEVICE_KEYS,
        "commit_sha",
        F.col("green.build_ts").alias("green_ts"),
        F.col("green.commit_sha").alias("green_commit_sha"),
        F.col("green.commit_sha").eqNullSafe(F.col("commit_sha")).alias("same_commit"),
    )


def compute_commit_statuses(builds: DataFrame) -> DataFrame:
    """Classify each commit as ``ready``, ``unsigned`` or ``failed`` based on its latest builds per device."""
    latest_ts = F.max("build_ts")

    def latest_fails_check(flag_col: str) -> Column:
        return F.max(F.when(~is_true(flag_col), F.col("build_ts"))).eqNullSafe(
            latest_ts
        )

    device_statuses = (
        builds.dropna(subset=["commit_sha", "build_ts"])
        .groupBy("commit_sha", *DEVICE_KEY)
        .agg(
            F.count("*").alias("builds"),
            F.min("build_ts").alias("first_ts"),
            latest_ts.alias("last_ts"),
            latest_fails_check("success").alias("failed"),
            (latest_fails_check("signing_ok") & ~latest_fails_check("success")).alias(
                "unsigned"
            ),
        )
    )
    status = (
        F.when(F.bool_or("failed"), "failed")
        .when(F.bool_or("unsigned"), "unsigned")
        .otherwise("ready")
    )
    return device_statuses.groupBy("commit_sha").agg(
        F.sum("builds").alias("build_count"),
        F.count("*").alias("device_count"),
        F.count_if("failed").alias("failed_devices"),
        F.count_if("unsigned").alias("unsigned_devices"),
        status.alias("status"),
        F.min("first_ts").alias("first_build_ts"),
        F.max("last_ts").alias("last_build_ts"),
    )


@job
def broken_branch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period when a branch was broken on a device, and its time to recovery."""
    return find_breakages(read_staged_builds(spark, data_dir))


@job
def last_green_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last known good commit before each failed build, as a starting point for bisection."""
    return find_last_green_builds(read_staged_builds(spark, data_dir))


@job
def commit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the release status of each commit, accounting for retries."""
    return compute_commit_statuses(read_staged_builds(spark, data_dir))
