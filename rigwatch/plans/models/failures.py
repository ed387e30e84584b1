"""Predict which builds will fail and which test failures are flaky."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import FIRST_SCORED_DAY
from rigwatch.functions.times import start_of_day
from rigwatch.plans.models.classifier import Classifier, log_bucket
from rigwatch.plans.warehouse.staging import read_staged_builds, read_staged_runs
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY


def predict_build_failures(builds: DataFrame, score_from: date) -> DataFrame:
    """Predict the failure probability of each build from ``score_from`` onwards, using pre-build features.

    Branches and prototypes are short-lived, so the model uses their kind, which generalises to new ones.
    """
    features = {
        "device": F.struct(*DEVICE_KEY),
        "hardware_kind": F.regexp_extract("hardware", r"\A\p{L}*", 0),
        "branch_kind": F.substring_index("branch", "/", 1),
        "queue": log_bucket("queue_seconds"),
    }
    labelled = builds.where(F.isnotnull("success")).withColumn(
        "failed", ~F.col("success")
    )
    in_scoring_period = F.col("build_ts") >= start_of_day(score_from)
    classifier = Classifier.fit(
        labelled.where(~in_scoring_period), F.col("failed"), features
    )
    scored = classifier.score(labelled.where(in_scoring_period), "failure_probability")
    return scored.select("event_id", "build_ts", "failed", "failure_probability")


def predict_flakes(runs: DataFrame, score_from: date) -> DataFrame:
    """Predict the probability that each failed run from ``score_from`` onwards is flaky."""
    features = {
        "suite": F.col("suite"),
        "device": F.struct(*DEVICE_KEY),
        "crashed": F.col("crash_on_test"),
        "duration": log_bucket("duration_seconds"),
    }
    failures = runs.where(~F.col("passed") & F.isnotnull("flaky"))
    in_scoring_period = F.col("test_ts") >= start_of_day(score_from)
    classifier = Classifier.fit(
        failures.where(~in_scoring_period), F.col("flaky"), features
    )
    scored = classifier.score(failures.where(in_scoring_period), "flaky_probability")
    return scored.select("event_id", "test_ts", "flaky", "flaky_probability")


@job
def predict_build_failure(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train a failure classifier on earlier builds and score last week's builds."""
    return predict_build_failures(read_staged_builds(spark, data_dir), score_from)


@job
def predict_flaky_failures(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Score last week's failed test runs, so that likely flakes can be rerun instead of reported."""
    return predict_flakes(read_staged_runs(spark, data_dir), score_from)
