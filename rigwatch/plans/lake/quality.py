"""Data quality checks on the raw events that the marts are built from."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import LAKE_SNAPSHOT_TIME
from rigwatch.functions.columns import alias_columns
from rigwatch.functions.rates import sum_or_zero, sum_where
from rigwatch.operators.joins import union_tables
from rigwatch.registry import job
from rigwatch.schema import BUILD, DEVICE_KEY, TEST_RUN
from rigwatch.sources.dataset import device_types, fleet_events
from rigwatch.workspace import eager_checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """Data quality results: one row per check, plus the names of the failed checks."""

    checks: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed


def check_events(events: DataFrame, devices: DataFrame, now: datetime) -> QualityReport:
    """Run all checks without stopping on failure. A row can fail multiple checks."""
    failure_counts = union_tables(
        _check_values(events, now),
        _count_failures(
            events, {"id_repeated": F.count("event_id") - F.count_distinct("event_id")}
        ),
        _check_unlisted_devices(events, devices),
        _check_build_references(events),
    )
    checks = eager_checkpoint(
        failure_counts.withColumn("ok", F.col("failed_rows") == 0)
    )
    return QualityReport(
        checks, [check.check_name for check in checks.where(~F.col("ok")).collect()]
    )


def _count_failures(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Evaluate the named aggregates and unpivot them into one row per check."""
    return df.agg(*alias_columns(aggregates)).unpivot(
        [], list(aggregates), "check_name", "failed_rows"
    )


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type").eqNullSafe(event_type)


def _check_values(events: DataFrame, now: datetime) -> DataFrame:
    is_build = _is_event_type(BUILD)
    is_test_run = _is_event_type(TEST_RUN)
    failure_conditions = {
        "id_missing": F.isnull("event_id"),
        "type_unknown": ~is_build & ~is_test_run,
        "time_missing": F.isnull("timestamp"),
        "time_future": F.col("timestamp") > now,
        "seconds_negative": F.least("duration_seconds", "queue_seconds") < 0,
        "outcome_missing": (is_build & F.isnull("success"))
        | (is_test_run & F.isnull("passed")),
    }
    return _count_failures(
        events,
        {name: F.count_if(condition) for name, condition in failure_conditions.items()},
    )


def _check_unlisted_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    unmatched = (
        events.groupBy(*DEVICE_KEY).count().join(devices, list(DEVICE_KEY), "left_anti")
    )
    return _count_failures(unmatched, {"device_unlisted": sum_or_zero("count")})


def _check_build_references(events: DataFrame) -> DataFrame:
    """Check test runs against their builds. Grouping by build id avoids a skewed join on heavily tested builds."""
    is_build = _is_event_type(BUILD)
    build_id = (
        F.when(is_build, F.col("event_id"))
        .otherwise(F.col("build_event_id"))
        .alias("build_id")
    )
    per_device = (
        events.where(F.col("event_type").isin(BUILD, TEST_RUN))
        .groupBy(build_id, *DEVICE_KEY)
        .agg(
            F.bool_or(is_build & F.isnotnull("event_id")).alias("built_here"),
            F.count_if(~is_build).alias("runs"),
        )
    )
    per_build = per_device.groupBy("build_id").agg(
        F.bool_or("built_here").alias("known"),
        F.sum("runs").alias("runs"),
        sum_where(~F.col("built_here"), "runs").alias("runs_elsewhere"),
    )
    build_exists = F.col("known")
    return _count_failures(
        per_build,
        {
            "build_unknown": sum_where(~build_exists, "runs"),
            "device_mismatch": sum_where(build_exists, "runs_elsewhere"),
        },
    )


@job
def check_raw_events(
    spark: SparkSession, data_dir: str, now: datetime = LAKE_SNAPSHOT_TIME
) -> DataFrame:
    """Count lake rows with missing or invalid values, duplicate ids or referential integrity violations."""
    report = check_events(
        fleet_events(spark, data_dir), device_types(spark, data_dir), now
    )
    if report.passed:
        log.info("the raw events passed all checks")
    else:
        log.warning("the raw events failed these checks: %s", ", ".join(report.failed))
    return report.checks
