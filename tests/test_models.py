"""Tests that models beat naive baselines on the holdout period without leaking holdout data into training."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigwatch.defaults import FIRST_SCORED_DAY, HISTORY_START
from rigwatch.functions.times import start_of_day
from rigwatch.plans.capacity.forecast import forecast_build_load, forecast_load
from rigwatch.plans.models.failures import (
    predict_build_failures,
    predict_flakes,
    predict_build_failure,
    predict_flaky_failures,
)
from rigwatch.plans.models.profiles import (
    cluster_suite_profiles,
    compute_suite_profiles,
    with_clusters,
)
from rigwatch.plans.models.run_times import predict_durations, predict_test_duration
from rigwatch.plans.warehouse.staging import read_staged_builds, read_staged_runs
from rigwatch.sources.dataset import device_types
from tests.builders import build, make_builds_df, run, make_runs_df
from tests.comparison import assert_rows_equal, collect_rows

SCORING_CUTOFF = start_of_day(FIRST_SCORED_DAY)


def columns(df, *names):
    return np.array(collect_rows(df, *names), dtype=float).T


def area_under_roc(labels, scores):
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def modify_rows_after_cutoff(df, timestamp_col, **overrides):
    """Override the given columns for rows at or after the scoring cutoff."""
    return df.withColumns(
        {
            name: F.when(F.col(timestamp_col) >= SCORING_CUTOFF, value).otherwise(
                F.col(name)
            )
            for name, value in overrides.items()
        }
    )


def test_build_failure_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    labels, probabilities = columns(
        predict_build_failure(spark, large_dir), "failed", "failure_probability"
    )
    assert area_under_roc(labels, probabilities) >= 0.58
    assert abs(probabilities.mean() - labels.mean()) <= 0.05


def test_flaky_failure_model_meets_auc_threshold(spark, large_dir):
    assert (
        area_under_roc(
            *columns(
                predict_flaky_failures(spark, large_dir), "flaky", "flaky_probability"
            )
        )
        >= 0.7
    )


def test_duration_model_beats_median_baseline(spark, large_dir):
    actual, predicted = columns(
        predict_test_duration(spark, large_dir), "duration_seconds", "predicted_seconds"
    )
    train_df = read_staged_runs(spark, large_dir).where(
        (F.col("test_ts") < SCORING_CUTOFF) & (F.col("duration_seconds") > 0)
    )
    median = np.median(columns(train_df, "duration_seconds"))
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_forecast_beats_platform_mean_baseline(spark, large_dir):
    builds_df = read_staged_builds(spark, large_dir)
    train_df = builds_df.where(
        (F.col("build_ts") >= start_of_day(HISTORY_START))
        & (F.col("build_ts") < SCORING_CUTOFF)
    )
    build_counts = dict(collect_rows(train_df.groupBy("platform").count()))
    train_hours = (FIRST_SCORED_DAY - HISTORY_START).days * 24
    forecast = collect_rows(forecast_build_load(spark, large_dir))
    total_abs_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in forecast
    )
    assert total_abs_error <= 0.8 * sum(
        abs(actual - build_counts[platform] / train_hours)
        for platform, _, actual, _ in forecast
    )


def test_forecast_covers_every_listed_platform_and_hour_without_leakage(
    spark, hostile_dir
):
    builds_df = read_staged_builds(spark, hostile_dir)
    devices_df = device_types(spark, hostile_dir)
    forecast_df = forecast_load(builds_df, devices_df, HISTORY_START, FIRST_SCORED_DAY)
    assert_rows_equal(
        forecast_df.groupBy("platform").count(),
        [("alpha", 168), ("Beta", 168), ("quiet", 168)],
    )
    assert all(
        0 <= predicted < math.inf
        for (predicted,) in collect_rows(forecast_df, "predicted_builds")
    )

    holdout_df = builds_df.where(
        "platform IN ('alpha', 'Beta') AND build_date BETWEEN '2026-03-10' AND '2026-03-16'"
    )
    hourly_counts_df = holdout_df.groupBy(
        "platform", F.window("build_ts", "1 hour")["start"]
    ).count()
    assert_rows_equal(
        forecast_df.where("actual_builds > 0").drop("predicted_builds"),
        hourly_counts_df,
    )

    train_only_forecast_df = forecast_load(
        builds_df.where(F.col("build_ts") < SCORING_CUTOFF),
        devices_df,
        HISTORY_START,
        FIRST_SCORED_DAY,
    )
    assert_rows_equal(
        train_only_forecast_df.drop("actual_builds"), forecast_df.drop("actual_builds")
    )


@pytest.mark.parametrize("folder", ["hostile_dir", "large_dir"])
def test_all_holdout_builds_are_scored_without_label_leakage(spark, request, folder):
    builds_df = read_staged_builds(spark, request.getfixturevalue(folder))
    scored_df = predict_build_failures(builds_df, FIRST_SCORED_DAY)
    holdout_df = builds_df.where(F.col("build_ts") >= SCORING_CUTOFF).dropna(
        subset="success"
    )
    assert_rows_equal(
        scored_df.where("failure_probability BETWEEN 0 AND 1").select("event_id"),
        holdout_df.select("event_id"),
    )

    perturbed_df = modify_rows_after_cutoff(
        builds_df,
        "build_ts",
        success=~F.col("success"),
        signing_ok=None,
        duration_seconds=1.0,
    )
    assert_rows_equal(
        predict_build_failures(perturbed_df.repartition(5), FIRST_SCORED_DAY).drop(
            "failed"
        ),
        scored_df.drop("failed"),
    )


def test_all_holdout_runs_are_scored_without_label_leakage(spark, hostile_dir):
    runs_df = read_staged_runs(spark, hostile_dir)
    holdout_df = runs_df.where(F.col("test_ts") >= SCORING_CUTOFF)

    flake_predictions_df = predict_flakes(runs_df, FIRST_SCORED_DAY)
    failures_df = holdout_df.where("NOT passed AND flaky IS NOT NULL")
    assert_rows_equal(
        flake_predictions_df.where("flaky_probability BETWEEN 0 AND 1").select(
            "event_id"
        ),
        failures_df.select("event_id"),
    )
    relabelled_predictions_df = predict_flakes(
        modify_rows_after_cutoff(runs_df, "test_ts", flaky=~F.col("flaky")),
        FIRST_SCORED_DAY,
    )
    assert_rows_equal(
        relabelled_predictions_df.drop("flaky"), flake_predictions_df.drop("flaky")
    )

    duration_predictions_df = predict_durations(runs_df, FIRST_SCORED_DAY)
    valid_durations_df = holdout_df.where("duration_seconds > 0")
    assert_rows_equal(
        duration_predictions_df.where("predicted_seconds > 0").select("event_id"),
        valid_durations_df.select("event_id"),
    )
    perturbed_df = modify_rows_after_cutoff(
        runs_df, "test_ts", duration_seconds=F.col("duration_seconds") * 2
    )
    assert_rows_equal(
        predict_durations(perturbed_df, FIRST_SCORED_DAY).drop("duration_seconds"),
        duration_predictions_df.drop("duration_seconds"),
    )


@pytest.mark.parametrize("history", [[], [build("2026-03-01 10:00")]])
def test_models_predict_with_little_or_no_training_data(spark, history):
    events = [
        *history,
        build("10:00", platform=None),
        run("10:00", suite=None, duration_seconds=5.0),
    ]
    (failure_probability,) = columns(
        predict_build_failures(make_builds_df(spark, events), FIRST_SCORED_DAY),
        "failure_probability",
    )[0]
    (predicted_seconds,) = columns(
        predict_durations(make_runs_df(spark, events), FIRST_SCORED_DAY),
        "predicted_seconds",
    )[0]
    assert 0 < failure_probability < 1 and 0 < predicted_seconds < math.inf


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_clusters_converge_and_meet_explained_variance_threshold(
    spark, request, folder
):
    profiles_df = cluster_suite_profiles(spark, request.getfixturevalue(folder))
    *features, cluster_ids = columns(profiles_df, *profiles_df.columns[3:])
    points = np.array(
        [(feature - feature.mean()) / feature.std() for feature in features]
    ).T
    assert set(cluster_ids) == {0, 1, 2, 3}

    squared_distances = np.array(
        [
            ((points - points[cluster_ids == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == cluster_ids).mean() >= 0.95
    assert (
        squared_distances[cluster_ids.astype(int), range(len(points))].sum()
        <= 0.65 * (points**2).sum()
    )


def test_fewer_profiles_than_clusters(spark):
    runs = [run(None, suite=None, passed=None, duration_seconds=2.0)] * 8
    runs += [run(None, suite=None, passed=False, flaky=True, duration_seconds=7.0)] * 2
    runs += [
        run(None, suite="Too few", duration_seconds=seconds)
        for seconds in [1.0] * 9 + [0.0, None]
    ]
    profiles_df = with_clusters(compute_suite_profiles(make_runs_df(spark, runs)))
    assert_rows_equal(profiles_df, [(None, "alpha", "A1", 0.2, 0.2, 0.0, 3.0, 0)])
