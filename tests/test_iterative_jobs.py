"""Tests comparing iterative jobs with pure Python reference implementations."""

import math
import random
from collections import defaultdict
from statistics import fmean, pstdev

import pytest

from rigwatch.operators.joins import BROADCAST_LIMIT_SETTING
from rigwatch.plans.builds.queueing import queue_change_points
from rigwatch.plans.models.attribution import flake_factor_attribution
from rigwatch.plans.suites.durations import clipped_duration_baselines
from rigwatch.plans.warehouse.staging import read_staged_builds, read_staged_runs
from rigwatch.schema import SUITE_DEVICE_KEY
from rigwatch.session import configured
from tests.builders import build, run, write_data_folder
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def stubborn_dir(tmp_path_factory):
    """Write a dataset that is slow to converge.

    Sigma clipping removes one duration outlier per iteration and hits the iteration limit.
    Queue times contain nested change points.
    """
    rng = random.Random(9)
    runs = [
        run("10:00", duration_seconds=seconds)
        for seconds in [100.1] * 50 + [200.0 * 5**n for n in range(13)]
    ]
    # Boundary case: with nine equal durations, a different tenth is always exactly three standard deviations from the mean.
    runs += [
        run("10:00", suite=f"On the limit at {baseline}", duration_seconds=seconds)
        for baseline in (60.1, 20_000.1, 50_000.3, 80_000.7, 90_000.9)
        for seconds in [baseline] * 9 + [baseline + 0.1]
    ]
    levels = [10] * 6 + [12] * 3 + [30] * 7 + [10] * 6 + [80] * 2 + [20] * 4
    builds = [
        build(f"2026-02-{day:02} 10:00", queue_seconds=float(level))
        for day, level in enumerate(levels, start=1)
        for _ in range(rng.randint(1, 3))
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("stubborn"), fleet_events=runs + builds
    )


@pytest.fixture(params=["sample_dir", "hostile_dir", "stubborn_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_sigma_clip(durations):
    retained, iterations = durations, 0
    while iterations < 10:
        mean, max_deviation = fmean(retained), 3 * pstdev(retained) + 1e-6
        inliers = [
            seconds for seconds in retained if abs(seconds - mean) <= max_deviation
        ]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(durations),
        len(retained),
        iterations,
        fmean(retained),
        fmean(retained) + 3 * pstdev(retained),
    )


def test_clipped_baselines_match_reference(spark, data_dir):
    groups = defaultdict(list)
    passed_df = read_staged_runs(spark, data_dir).where(
        "passed AND duration_seconds > 0"
    )
    for *key, seconds in collect_rows(passed_df, *SUITE_DEVICE_KEY, "duration_seconds"):
        groups[tuple(key)].append(seconds)
    expected = [
        (*key, *reference_sigma_clip(durations)) for key, durations in groups.items()
    ]
    assert_rows_equal(clipped_duration_baselines(spark, data_dir), expected)


def reference_segments(days):
    def get_queue_times(segment):
        return [seconds for _, queue_times in segment for seconds in queue_times]

    def score_split(split):
        left = get_queue_times(days[:split])
        right = get_queue_times(days[split:])
        return round(
            abs(fmean(left) - fmean(right))
            * math.sqrt(len(left) * len(right))
            / len(left + right),
            6,
        )

    best_split = max(range(3, len(days) - 2), key=score_split, default=None)
    if best_split:
        low_mean, high_mean = sorted(
            [
                fmean(get_queue_times(days[:best_split])),
                fmean(get_queue_times(days[best_split:])),
            ]
        )
        if round(high_mean / low_mean, 6) >= 1.2:
            return reference_segments(days[:best_split]) + reference_segments(
                days[best_split:]
            )
    return [
        (
            days[0][0],
            days[-1][0],
            len(get_queue_times(days)),
            fmean(get_queue_times(days)),
        )
    ]


def test_queue_change_points_match_reference(spark, data_dir):
    queue_times = defaultdict(lambda: defaultdict(list))
    queued_df = (
        read_staged_builds(spark, data_dir)
        .where("queue_seconds > 0")
        .dropna(subset=["platform", "build_date"])
    )
    for platform, day, seconds in collect_rows(
        queued_df, "platform", "build_date", "queue_seconds"
    ):
        queue_times[platform][day].append(seconds)
    expected = [
        (platform, *segment)
        for platform, days in queue_times.items()
        for segment in reference_segments(sorted(days.items()))
    ]
    assert_rows_equal(queue_change_points(spark, data_dir), expected)


def reference_flake_factors(spark, data_dir, iterations):
    valid_df = read_staged_runs(spark, data_dir).dropna(subset=list(SUITE_DEVICE_KEY))
    runs = collect_rows(valid_df.fillna({"flaky": False}), *SUITE_DEVICE_KEY, "flaky")
    base_rate = fmean(flaky for *_, flaky in runs)
    runs_by_suite = defaultdict(list)
    runs_by_device = defaultdict(list)
    for suite_name, platform, hardware, flaky in runs:
        suite_key = ("suite", suite_name, None, None)
        device_key = ("device", None, platform, hardware)
        runs_by_suite[suite_key].append((device_key, flaky))
        runs_by_device[device_key].append((suite_key, flaky))

    factors = defaultdict(lambda: 1.0)
    for _ in range(iterations):
        for key, group_runs in (runs_by_suite | runs_by_device).items():
            expected_flakes = sum(
                base_rate * factors[other_key] for other_key, _ in group_runs
            )
            factors[key] = (
                sum(flaky for _, flaky in group_runs) / expected_flakes
                if expected_flakes
                else 0.0
            )
    return [
        (*key, len(group_runs), sum(flaky for _, flaky in group_runs), factors[key])
        for key, group_runs in (runs_by_suite | runs_by_device).items()
    ]


def test_flake_factors_match_reference(spark, data_dir):
    assert_rows_equal(
        flake_factor_attribution(spark, data_dir),
        reference_flake_factors(spark, data_dir, 20),
    )


@pytest.mark.parametrize("iterations", [1, 3])
def test_flake_factors_match_reference_above_broadcast_limit(
    spark, hostile_dir, iterations
):
    with configured(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        factors_df = flake_factor_attribution(spark, hostile_dir, iterations)
    assert_rows_equal(
        factors_df, reference_flake_factors(spark, hostile_dir, iterations)
    )
