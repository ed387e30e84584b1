"""Forecast hourly build load from its daily and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.defaults import FIRST_SCORED_DAY, HISTORY_START
from rigwatch.functions.rates import ratio
from rigwatch.functions.times import EPOCH, HOUR, to_micros, start_of_day, period_index
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.registry import job
from rigwatch.sources.dataset import device_types
from rigwatch.workspace import eager_checkpoint

HOURS_PER_WEEK = 168

# Prior strength: the builds a platform needs in an hour of the week for its history to be weighted equally with the fleet's.
_PRIOR_BUILDS = 200


def forecast_load(
    builds: DataFrame,
    devices: DataFrame,
    learn_from: date,
    forecast_from: date,
    horizon_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Return predicted and actual builds per platform in ``devices`` for ``horizon_hours`` from ``forecast_from``.

    The baseline is the platform's mean load times the fleet-wide day-of-week and hour-of-day
    factors. The more builds a platform has had in that hour of the week, the more weight its
    own history gets relative to the baseline.
    """
    train_start, cutoff = (
        (start_of_day(day) - EPOCH) // HOUR for day in (learn_from, forecast_from)
    )
    hourly_counts = eager_checkpoint(
        _count_hourly_builds(
            builds, devices, train_start, cutoff + horizon_hours
        ).withColumns(
            {
                "week_hour": F.pmod("hour", HOURS_PER_WEEK),
                "learnt": F.when(F.col("hour") < cutoff, F.col("builds")),
            }
        )
    )
    week_hour_window = Window.partitionBy("platform", "week_hour")
    baseline = F.zeroifnull(
        F.avg("learnt").over(Window.partitionBy("platform"))
    ) * _fleet_seasonality_factor(hourly_counts)
    correction = (
        F.zeroifnull(F.sum("learnt").over(week_hour_window)) + _PRIOR_BUILDS
    ) / (baseline * F.count("learnt").over(week_hour_window) + _PRIOR_BUILDS)
    forecast = hourly_counts.withColumn(
        "predicted_builds", baseline * correction
    ).where(F.col("hour") >= cutoff)
    hour_start = F.timestamp_micros(F.col("hour") * to_micros(HOUR)).alias("hour_start")
    return forecast.select(
        "platform",
        hour_start,
        F.col("builds").alias("actual_builds"),
        "predicted_builds",
    )


def _count_hourly_builds(
    builds: DataFrame, devices: DataFrame, start_hour: int, end_hour: int
) -> DataFrame:
    """Count hourly builds per platform in ``devices`` over ``[start_hour, end_hour)``, filling gaps with zero."""
    in_range = (F.col("build_ts") >= EPOCH + start_hour * HOUR) & (
        F.col("build_ts") < EPOCH + end_hour * HOUR
    )
    counts = (
        builds.where(in_range)
        .groupBy("platform", period_index("build_ts", HOUR).alias("hour"))
        .count()
    )
    hours = F.explode(F.sequence(F.lit(start_hour).cast("bigint"), F.lit(end_hour - 1)))
    time_spine = devices.select("platform").distinct().withColumn("hour", hours)
    return time_spine.join(
        counts.withColumnRenamed("count", "builds"), ["platform", "hour"], "left"
    ).fillna({"builds": 0})


def _fleet_seasonality_factor(hourly_counts: DataFrame) -> Column:
    """Return the product of a row's day-of-week and hour-of-day factors, each relative to the fleet's mean load."""
    weekday = F.floor(F.col("week_hour") / 24).cast("int")
    hour_of_day = (F.col("week_hour") % 24).cast("int")

    def compute_factors(season: Column, num_seasons: int) -> Column:
        return F.array(
            *(
                ratio(F.avg(F.when(season == n, F.col("learnt"))), F.avg("learnt"))
                for n in range(num_seasons)
            )
        )

    seasonality = hourly_counts.agg(
        F.struct(
            compute_factors(weekday, 7).alias("days"),
            compute_factors(hour_of_day, 24).alias("hours"),
        )
    ).scalar()
    return (
        F.coalesce(seasonality["days"][weekday], F.lit(1.0))
        * seasonality["hours"][hour_of_day]
    )


@job
def forecast_build_load(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = HISTORY_START,
    forecast_from: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Forecast each platform's hourly builds one week ahead, alongside the actual counts."""
    return forecast_load(
        read_staged_builds(spark, data_dir),
        device_types(spark, data_dir),
        learn_from,
        forecast_from,
    )
