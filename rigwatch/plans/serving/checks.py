"""Validate serving outputs before they reach consumers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rigwatch.defaults import TODAY, TREND_DAYS
from rigwatch.functions.times import utc_text
from rigwatch.operators.shapes import check_shapes
from rigwatch.plans.serving.history import platform_trends
from rigwatch.plans.serving.live import minute_health
from rigwatch.plans.serving.shapes import FLAKY_TEST, LIVE_BUILD_HEALTH, PLATFORM_TREND
from rigwatch.plans.warehouse.marts import daily_build_health, suite_flakiness
from rigwatch.plans.warehouse.staging import (
    BUILDS,
    read_staged_builds,
    read_staged_runs,
)
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY
from rigwatch.sources.live_store import get_latest_minutes


def validate_serving_outputs(
    builds: DataFrame, runs: DataFrame, today: date
) -> DataFrame:
    """Compute all three serving outputs, reject schema mismatches, and count nulls in required columns."""
    trends = platform_trends(
        daily_build_health(builds.where(BUILDS.since(today, TREND_DAYS))), today
    )
    live_health = get_latest_minutes(
        minute_health(builds, DEVICE_KEY), DEVICE_KEY
    ).withColumn("window_end", utc_text("window_end"))
    return check_shapes(
        [
            (PLATFORM_TREND, trends),
            (FLAKY_TEST, suite_flakiness(runs, today)),
            (LIVE_BUILD_HEALTH, live_health),
        ]
    )


@job
def check_served_results(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report nulls in required columns of the trends, the leaderboard and the live view."""
    return validate_serving_outputs(
        read_staged_builds(spark, data_dir), read_staged_runs(spark, data_dir), today
    )
