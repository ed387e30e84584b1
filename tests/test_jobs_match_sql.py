"""Tests that every job with a reference SQL query returns the same columns and rows as that query."""

import pytest

from rigwatch.operators.joins import BROADCAST_LIMIT_SETTING
from rigwatch.registry import get_all_jobs, get_reference_sql
from rigwatch.session import configured
from tests.comparison import assert_matches_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Simulate a large workload by disabling broadcast joins and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("folder", ["sample_dir", "hostile_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_test_mart_history",
        "branch_test_health",
        "dashboard_live_table",
        "failure_incident_clusters",
        "slow_build_outliers",
        "suite_cofailure_pairs",
        "wasted_test_time",
    ],
)
def test_job_matches_reference_sql_without_broadcast_joins(spark, hostile_dir, name):
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_matches_sql(
            JOBS[name](spark, hostile_dir), get_reference_sql(JOBS[name]), hostile_dir
        )


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).count() == (
        1 if name == "stream_live_freshness" else 0
    )
