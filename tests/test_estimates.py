"""Tests that approximate aggregates stay within their stated error bounds."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from rigwatch.plans.builds.estimates import (
    approx_active_commits,
    approx_weekly_duration_quantiles,
    daily_duration_sketches,
    estimate_trailing_activity,
)
from rigwatch.plans.warehouse.staging import read_staged_builds
from tests.builders import build, write_data_folder
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a dataset with far more builds and commits per day than a sketch can represent exactly."""
    rng = random.Random(5)
    builds = [
        build(
            f"2026-03-{rng.choice([1, 2, 3, 12]):02} 10:00",
            duration_seconds=rng.lognormvariate(5, 1),
            commit_sha=f"c{rng.randrange(60_000)}",
            branch=f"work/{rng.randrange(3000)}",
        )
        for _ in range(120_000)
    ]
    return write_data_folder(tmp_path_factory.mktemp("busy"), fleet_events=builds)


@pytest.fixture(params=["sample_dir", "hostile_dir", "busy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_durations_by_period(spark, data_dir, to_period):
    groups = defaultdict(list)
    for day, platform, seconds in collect_rows(
        read_staged_builds(spark, data_dir),
        "build_date",
        "platform",
        "duration_seconds",
    ):
        if seconds is not None:
            groups[day and to_period(day), platform].append(seconds)
    return {key: sorted(values) for key, values in groups.items()}


def assert_near_rank(estimate, sorted_values, quantile, rank_error):
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_weekly_quantiles_are_within_two_percent_rank_error(spark, data_dir):
    durations = group_durations_by_period(
        spark, data_dir, lambda day: day - timedelta(days=day.weekday())
    )
    weekly_rows = collect_rows(approx_weekly_duration_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in weekly_rows],
        [(*key, len(values)) for key, values in durations.items() if key[0]],
    )
    for week_start, platform, _, *estimates in weekly_rows:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, durations[week_start, platform], quantile, 0.02)


def test_daily_sketch_size_is_bounded(spark, busy_dir):
    sketches = collect_rows(
        daily_duration_sketches(read_staged_builds(spark, busy_dir)), "sketch"
    )
    assert max(len(sketch) for (sketch,) in sketches) < 25_000


def test_active_commit_and_branch_estimates_are_within_five_percent(spark, data_dir):
    daily_builds = defaultdict(list)
    columns = "platform", "build_date", "commit_sha", "branch"
    for platform, day, *git_refs in collect_rows(
        read_staged_builds(spark, data_dir), *columns
    ):
        if day:
            daily_builds[platform, day].append(git_refs)
    window_rows = collect_rows(approx_active_commits(spark, data_dir))
    assert_rows_equal([row[:2] for row in window_rows], daily_builds)
    for platform, day, build_count, *estimates in window_rows:
        builds = [
            git_refs
            for days_back in range(8)
            for git_refs in daily_builds.get(
                (platform, day - timedelta(days=days_back)), []
            )
        ]
        assert build_count == len(builds)
        for estimate, values in zip(estimates, zip(*builds), strict=True):
            exact_count = len(set(values) - {None, ""})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, data_dir):
    builds_df = read_staged_builds(spark, data_dir)
    baseline_df = estimate_trailing_activity(builds_df.coalesce(1))
    duplicated_df = estimate_trailing_activity(
        builds_df.union(builds_df).repartition(7)
    )
    assert_rows_equal(
        duplicated_df.drop("build_count"), baseline_df.drop("build_count")
    )
