"""Predict how long a suite takes on a device."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import FIRST_SCORED_DAY
from rigwatch.functions.times import start_of_day
from rigwatch.operators.joins import prepare_lookup, null_safe_join
from rigwatch.plans.warehouse.staging import read_staged_runs
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY, SUITE_DEVICE_KEY
from rigwatch.workspace import eager_checkpoint

# (Grouping keys, prior run count) in fitting order. At the prior run count, an effect is shrunk by half.
_FACTORS = ((("suite",), 0.5), (DEVICE_KEY, 3.0), (SUITE_DEVICE_KEY, 10.0))
_DEFAULT_DURATION_SECONDS = 180.0


def predict_durations(runs: DataFrame, score_from: date) -> DataFrame:
    """Return each run from ``score_from`` onwards with its ``predicted_seconds``.

    The prediction is a baseline duration multiplied by suite, device and interaction factors.
    Fitting in log space keeps hung runs from dominating. Factors with few observations are shrunk
    towards 1, so a known suite on a new prototype still gets a good estimate.
    """
    valid_runs = runs.where(F.col("duration_seconds") > 0)
    in_scoring_period = F.col("test_ts") >= start_of_day(score_from)
    train_stats = eager_checkpoint(
        valid_runs.where(~in_scoring_period)
        .groupBy(*SUITE_DEVICE_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.sum(F.log("duration_seconds")).alias("log_total"),
        )
    )
    mean_log = F.sum("log_total") / F.sum("runs")
    intercept = train_stats.agg(
        F.coalesce(mean_log, F.log(F.lit(_DEFAULT_DURATION_SECONDS)))
    ).first()[0]

    train_stats, scored = (
        df.withColumn("estimate", F.lit(intercept))
        for df in (train_stats, valid_runs.where(in_scoring_period))
    )
    for keys, prior_runs in _FACTORS:
        residual_sum = F.sum(F.col("log_total") - F.col("runs") * F.col("estimate"))
        effects = prepare_lookup(
            train_stats.groupBy(*keys).agg(
                (residual_sum / (F.sum("runs") + prior_runs)).alias("effect")
            )
        )
        train_stats, scored = (
            _with_effect(df, effects, keys) for df in (train_stats, scored)
        )
    return scored.select(
        "event_id",
        "test_ts",
        "duration_seconds",
        F.exp("estimate").alias("predicted_seconds"),
    )


def _with_effect(
    df: DataFrame, effects: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    joined = null_safe_join(df, effects, join_keys, "left")
    return joined.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("effect")
    ).drop("effect")


@job
def predict_test_duration(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Model duration by suite and device for scheduling, and score last week's runs."""
    return predict_durations(read_staged_runs(spark, data_dir), score_from)
