"""Per-device build health and inactivity over time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.defaults import HISTORY_START, KEY_TTL, LAKE_SNAPSHOT_TIME
from rigwatch.functions.rates import round_for_comparison, health_band
from rigwatch.functions.times import (
    HOUR,
    start_of_day,
    period_index,
    period_start,
    seconds_between,
    shift_timestamp,
)
from rigwatch.operators.sessions import aggregate_time_slots
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY
from rigwatch.sources.dataset import device_types
from rigwatch.workspace import eager_checkpoint


def find_inactivity_gaps(
    builds: DataFrame,
    devices: DataFrame,
    start: datetime,
    end: datetime,
    gap_threshold: timedelta = KEY_TTL,
) -> DataFrame:
    """Find build gaps longer than ``gap_threshold`` between ``start`` and ``end`` for each device in ``devices``.

    No such gap fits inside a slot of that width, so only each slot's first and last build are needed.
    """
    slots = aggregate_time_slots(
        builds.where(F.col("build_ts").between(start, end)),
        DEVICE_KEY,
        "build_ts",
        gap_threshold,
    )
    known_device_slots = slots.drop("slot").join(devices, list(DEVICE_KEY), "left_semi")
    boundaries = devices.select(
        *DEVICE_KEY, F.explode(F.lit([start, end])).alias("first_ts")
    )
    activity = known_device_slots.unionByName(
        boundaries.withColumn("last_ts", F.col("first_ts"))
    )

    gap_start = F.lag("last_ts").over(
        Window.partitionBy(*DEVICE_KEY).orderBy("first_ts", "last_ts")
    )
    return (
        activity.select(
            *DEVICE_KEY,
            gap_start.alias("silent_from"),
            F.col("first_ts").alias("silent_until"),
        )
        .where(F.col("silent_until") > shift_timestamp("silent_from", gap_threshold))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .withColumn("ongoing", F.col("silent_until") == end)
    )


def aggregate_device_hours(builds: DataFrame) -> DataFrame:
    """Count builds and successes per device and hour."""
    valid_builds = builds.where(F.isnotnull("build_ts"))
    return valid_builds.groupBy(
        *DEVICE_KEY, period_start("build_ts", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("builds"), F.count_if("success").alias("successes"))


def find_worst_devices(builds: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the device in ``devices`` with the lowest success rate per hour, breaking ties by most builds."""
    sort_key = F.struct(
        (F.col("successes") / F.col("builds")).alias("success_rate"),
        (-F.col("builds")).alias("negated"),
        *DEVICE_KEY,
    )
    known_device_hours = aggregate_device_hours(builds).join(
        devices, list(DEVICE_KEY), "left_semi"
    )
    hourly_stats = known_device_hours.groupBy("hour_start").agg(
        F.min(sort_key).alias("worst"),
        F.count("*").alias("active_devices"),
        (F.sum("successes") / F.sum("builds")).alias("fleet_success_rate"),
    )
    return hourly_stats.select(
        "hour_start",
        "worst.platform",
        "worst.hardware",
        (-F.col("worst.negated")).alias("build_count"),
        "worst.success_rate",
        "active_devices",
        "fleet_success_rate",
    )


def compute_failure_z_scores(builds: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Run a two-proportion z-test of each device's failure rate against that of all other devices."""
    device_counts = eager_checkpoint(
        builds.groupBy(*DEVICE_KEY).agg(
            F.count("*").alias("build_count"),
            (F.count("*") - F.count_if("success")).alias("failed_count"),
        )
    )
    fleet_totals = device_counts.agg(
        F.struct(
            F.sum("build_count").alias("builds"), F.sum("failed_count").alias("failed")
        )
    ).scalar()
    device_builds = F.col("build_count")
    rest_builds = F.col("fleet.builds") - F.col("build_count")
    device_rate = F.col("failed_count") / device_builds
    rest_rate = F.try_divide(F.col("fleet.failed") - F.col("failed_count"), rest_builds)
    pooled_rate = F.col("fleet.failed") / F.col("fleet.builds")
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / device_builds + F.try_divide(F.lit(1), rest_builds))
    )
    z_score = F.try_divide(device_rate - rest_rate, std_error)
    return device_counts.withColumn("fleet", fleet_totals).select(
        *device_counts.columns,
        device_rate.alias("failure_rate"),
        rest_rate.alias("rest_failure_rate"),
        z_score.alias("z_score"),
        F.coalesce(round_for_comparison(z_score) >= z_threshold, F.lit(False)).alias(
            "unhealthy"
        ),
    )


def find_health_band_streaks(builds: DataFrame) -> DataFrame:
    """Group each device's consecutive hours in the same health band into episodes."""
    hourly_stats = aggregate_device_hours(builds).withColumn(
        "band", health_band(F.col("successes") / F.col("builds"))
    )
    # Gaps and islands: the hour index minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy(*DEVICE_KEY, "band").orderBy("hour_start")
    )
    episodes = (
        hourly_stats.withColumn(
            "episode", period_index("hour_start", HOUR) - row_number
        )
        .groupBy(*DEVICE_KEY, "band", "episode")
        .agg(
            F.min("hour_start").alias("episode_start"),
            shift_timestamp(F.max("hour_start"), HOUR).alias("episode_end"),
            F.sum("builds").alias("build_count"),
            (F.sum("successes") / F.sum("builds")).alias("success_rate"),
        )
    )
    return episodes.select(
        *DEVICE_KEY,
        "episode_start",
        "episode_end",
        "band",
        "build_count",
        "success_rate",
    )


@job
def silent_device_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = start_of_day(HISTORY_START),
    end: datetime = LAKE_SNAPSHOT_TIME,
) -> DataFrame:
    """Find periods when an official device reported no builds for over an hour and expired from the live view."""
    return find_inactivity_gaps(
        read_staged_builds(spark, data_dir), device_types(spark, data_dir), start, end
    )


@job
def worst_device_each_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the official device with the lowest success rate in each hour."""
    return find_worst_devices(
        read_staged_builds(spark, data_dir), device_types(spark, data_dir)
    )


@job
def unhealthy_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag devices whose builds fail significantly more often than the rest of the fleet's."""
    return compute_failure_z_scores(read_staged_builds(spark, data_dir))


@job
def health_band_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each device's history into good, warn and bad episodes."""
    return find_health_band_streaks(read_staged_builds(spark, data_dir))
