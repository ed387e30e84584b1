"""Compute metrics for the dashboard panels."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import (
    DASHBOARD_LEADERBOARD_ROWS,
    STORE_SNAPSHOT_TIME,
    TODAY,
    TREND_DAYS,
)
from rigwatch.functions.labels import day_label, percent_label, seconds_label
from rigwatch.functions.rates import (
    round_for_comparison,
    health_band,
    share,
    sum_or_zero,
    weighted_rate,
)
from rigwatch.operators.ranking import nulls_last, with_row_number
from rigwatch.plans.serving.history import flaky_leaderboard, platform_trends
from rigwatch.plans.serving.live import serve_live_build_health
from rigwatch.plans.warehouse.names import BUILD_MART
from rigwatch.plans.warehouse.staging import BUILDS, read_staged_builds
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY
from rigwatch.sources.catalog import Schema


def aggregate_live_health(
    live_health: DataFrame, group_keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate live device health. Success rate is weighted by build count; duration is an unweighted mean."""
    totals = live_health.groupBy(*group_keys).agg(
        sum_or_zero("build_count").alias("total_builds"),
        weighted_rate("success_rate", "build_count").alias("success_rate"),
        F.coalesce(F.avg(F.zeroifnull("avg_duration_seconds")), F.lit(0.0)).alias(
            "avg_duration_seconds"
        ),
        F.count("*").alias("active_combos"),
        *extra_aggs,
    )
    return totals.withColumn("band", health_band(round_for_comparison("success_rate")))


def stat_cards(live_health: DataFrame) -> DataFrame:
    """Return one row of summary metrics, all 0 if there are no live devices."""
    return _with_labels(
        aggregate_live_health(
            live_health, (), F.count_distinct("platform").alias("platform_count")
        )
    )


def live_table(live_health: DataFrame) -> DataFrame:
    """Rank live devices by success rate, lowest first."""
    ranked = with_row_number(
        live_health.drop("window_end"), nulls_last("success_rate", *DEVICE_KEY)
    )
    return _with_labels(
        ranked.withColumn("band", health_band(round_for_comparison("success_rate")))
    )


def platform_breakdown(live_health: DataFrame) -> DataFrame:
    """Rank platforms by build-weighted live success rate, lowest first."""
    platform_health = aggregate_live_health(live_health, ["platform"]).select(
        "platform", F.col("total_builds").alias("build_count"), "success_rate", "band"
    )
    return with_row_number(
        platform_health, [round_for_comparison("success_rate"), *nulls_last("platform")]
    )


def success_trend(trends: DataFrame) -> DataFrame:
    """Aggregate per-platform trends into a daily build-weighted success rate."""
    daily_rates = trends.groupBy("date").agg(
        day_label(F.col("date").cast("date")).alias("day_label"),
        F.sum("build_count").alias("build_count"),
        weighted_rate("success_rate", "build_count").alias("success_rate"),
    )
    return with_row_number(daily_rates, ["date"])


def build_dashboard_panels(
    live_health: DataFrame, build_mart: DataFrame, test_mart: DataFrame, today: date
) -> dict[str, DataFrame]:
    """Return all five panels, keyed by name."""
    return {
        "stat_cards": stat_cards(live_health),
        "live_table": live_table(live_health),
        "platform_breakdown": platform_breakdown(live_health),
        "success_trend": success_trend(platform_trends(build_mart, today)),
        "flaky_leaderboard": flaky_leaderboard(test_mart, DASHBOARD_LEADERBOARD_ROWS),
    }


def _with_labels(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "rate_label": percent_label("success_rate"),
            "duration_label": seconds_label("avg_duration_seconds"),
        }
    )


@job
def dashboard_stat_cards(
    spark: SparkSession, data_dir: str, now: datetime = STORE_SNAPSHOT_TIME
) -> DataFrame:
    """Summarise fleet-wide live health for the dashboard's stat cards."""
    return stat_cards(serve_live_build_health(spark, data_dir, now))


@job
def dashboard_live_table(
    spark: SparkSession, data_dir: str, now: datetime = STORE_SNAPSHOT_TIME
) -> DataFrame:
    """List the live devices with their health bands, worst first."""
    return live_table(serve_live_build_health(spark, data_dir, now))


@job
def dashboard_platform_breakdown(
    spark: SparkSession, data_dir: str, now: datetime = STORE_SNAPSHOT_TIME
) -> DataFrame:
    """Compare the platforms by their live, build-weighted success rate."""
    return platform_breakdown(serve_live_build_health(spark, data_dir, now))


@job
def dashboard_success_trend(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days: int = TREND_DAYS,
    schema: str | None = None,
) -> DataFrame:
    """Compute the fleet-wide success rate for each recent day.

    Reads the build mart in ``schema`` if given. Otherwise aggregates recent builds directly, skipping percentiles.
    """
    if schema:
        return success_trend(
            platform_trends(Schema(spark, schema).read(BUILD_MART), today, days)
        )
    recent_builds = read_staged_builds(spark, data_dir).where(BUILDS.since(today, days))
    grouped_builds = recent_builds.groupBy(
        F.col("build_date").cast("string").alias("date"), "platform"
    )
    return success_trend(
        grouped_builds.agg(
            F.count("*").alias("build_count"), share("success").alias("success_rate")
        )
    )
