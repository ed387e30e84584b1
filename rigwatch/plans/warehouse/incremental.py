"""Refresh the marts incrementally and backfill the historical snapshots that refreshes overwrite."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import HISTORY_START, TODAY, WEEK_DAYS
from rigwatch.functions.times import DAY, is_on_days
from rigwatch.operators.ranking import nulls_last, with_group_row_number
from rigwatch.operators.trailing import explode_trailing_window
from rigwatch.plans.warehouse.marts import (
    add_flake_counts,
    daily_build_health,
    flake_counts,
    suite_flakiness,
    with_flake_rate,
)
from rigwatch.plans.warehouse.names import (
    BUILD_MART,
    MART_SCHEMA,
    TEST_HISTORY,
    TEST_MART,
)
from rigwatch.plans.warehouse.staging import (
    BUILDS,
    RUNS,
    read_staged_builds,
    read_staged_runs,
)
from rigwatch.registry import job
from rigwatch.schema import SUITE_DEVICE_KEY
from rigwatch.sources.catalog import PartitionSpec, Schema
from rigwatch.sources.dataset import landed_events

INCREMENTAL_SCHEMA = "analytics_incremental"


def get_affected_days(landed_builds: DataFrame) -> set[int | None]:
    """Collect the distinct build dates as days since the Unix epoch; at most one value per calendar day."""
    return {
        day
        for (day,) in landed_builds.select(F.unix_date("build_date"))
        .distinct()
        .collect()
    }


def update_build_mart(
    target: Schema, all_builds: DataFrame, epoch_days: Collection[int | None]
) -> DataFrame:
    """Recompute the given date partitions of the build mart and return the full mart.

    Percentiles cannot be updated incrementally, so each affected day is recomputed from all its
    builds. Other days are neither read nor written.
    """
    affected_builds = all_builds.where(
        is_on_days("build_ts", epoch_days) & _is_in_days("build_date", epoch_days)
    )
    return target.replace_partitions(BUILD_MART, daily_build_health(affected_builds))


def update_test_mart(
    mart: DataFrame,
    runs: DataFrame,
    landed_runs: DataFrame,
    last_refresh_date: date,
    today: date,
) -> DataFrame:
    """Roll a test mart built from ``runs`` on ``last_refresh_date`` forward to ``today``.

    Counts are additive, so it is enough to subtract the days that left the window and add the landed runs.
    """
    week = WEEK_DAYS * DAY
    expired_counts = flake_counts(
        runs.where(RUNS.between(last_refresh_date - week, today - week - DAY))
    )
    new_counts = flake_counts(landed_runs.where(RUNS.since(today, WEEK_DAYS)))
    negated_counts = expired_counts.withColumns(
        {name: -F.col(name) for name in ("flaky_runs_7d", "total_runs_7d")}
    )
    totals = add_flake_counts(
        mart.drop("flake_rate").unionByName(new_counts).unionByName(negated_counts)
    )
    return with_flake_rate(totals.where(F.col("total_runs_7d") > 0))


def diff_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return every suite/device pair in either test mart, with its new metrics and ``change_kind``."""
    metrics = F.struct("flaky_runs_7d", "total_runs_7d", "flake_rate")
    combined = old_mart.select(*SUITE_DEVICE_KEY, metrics.alias("old")).unionByName(
        new_mart.select(*SUITE_DEVICE_KEY, metrics.alias("new")),
        allowMissingColumns=True,
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    paired = combined.groupBy(*SUITE_DEVICE_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return paired.select(*SUITE_DEVICE_KEY, "new.*", change_kind.alias("change_kind"))


def compute_flakiness_history(
    runs: DataFrame, first: date, last: date, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Compute a ranked snapshot of the test mart for each date from ``first`` to ``last``.

    Runs are pre-aggregated by day, so only the daily counts are exploded across the trailing windows.
    """
    runs_in_range = runs.where(RUNS.between(first - window_days * DAY, last))
    daily_counts = flake_counts(
        runs_in_range.withColumnRenamed("test_date", "as_of"),
        ["as_of", *SUITE_DEVICE_KEY],
    )
    exploded_counts = explode_trailing_window(daily_counts, "as_of", window_days).where(
        F.col("as_of").between(first, last)
    )
    history = with_flake_rate(
        add_flake_counts(exploded_counts, ["as_of", *SUITE_DEVICE_KEY])
    )
    return with_group_row_number(
        history, ["as_of"], [F.desc("flake_rate"), *nulls_last(*SUITE_DEVICE_KEY)]
    )


def _is_in_days(date_col: str, epoch_days: Collection[int | None]) -> Column:
    matches_day = F.unix_date(date_col).isin(
        [day for day in epoch_days if day is not None]
    )
    return F.when(F.isnull(date_col), None in epoch_days).otherwise(matches_day)


@job
def refresh_build_mart_incremental(
    spark: SparkSession, data_dir: str, schema: str = INCREMENTAL_SCHEMA
) -> DataFrame:
    """Create the build mart, then apply the landed events by overwriting only the affected date partitions."""
    target = Schema(spark, schema)
    builds = read_staged_builds(spark, data_dir)
    landed_builds = BUILDS.rows(landed_events(spark, data_dir))
    target.replace_table(
        BUILD_MART, daily_build_health(builds), PartitionSpec("build_date")
    )
    affected_days = get_affected_days(landed_builds)
    mart = update_build_mart(target, builds.unionByName(landed_builds), affected_days)
    return mart.withColumn("rewritten", _is_in_days("build_date", affected_days))


@job
def roll_test_mart_forward(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    schema: str = INCREMENTAL_SCHEMA,
) -> DataFrame:
    """Build today's test mart, roll it forward one day with the landed runs, and report the changes."""
    target = Schema(spark, schema)
    runs = read_staged_runs(spark, data_dir)
    landed_runs = RUNS.rows(landed_events(spark, data_dir))
    old_mart = target.replace_table(TEST_MART, suite_flakiness(runs, today))
    new_mart = target.replace_table(
        TEST_MART, update_test_mart(old_mart, runs, landed_runs, today, today + DAY)
    )
    return diff_marts(old_mart, new_mart)


@job
def backfill_test_mart_history(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START,
    last: date = TODAY,
    schema: str = MART_SCHEMA,
) -> DataFrame:
    """Backfill daily snapshots of the test mart into a date-partitioned table.

    To reprocess one day later, pass its :func:`compute_flakiness_history` result to ``Schema.replace_partitions``.
    """
    history = compute_flakiness_history(read_staged_runs(spark, data_dir), first, last)
    return Schema(spark, schema).replace_table(
        TEST_HISTORY, history, PartitionSpec("as_of")
    )
