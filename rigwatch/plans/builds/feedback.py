"""Developer feedback latency, from build request to first test result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.times import seconds_between, utc_date
from rigwatch.operators.percentiles import exact_percentiles
from rigwatch.plans.warehouse.staging import read_staged_builds, read_staged_runs
from rigwatch.registry import job


def compute_feedback_times(builds: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute median and p95 latency from enqueue to first test result, per date and platform.

    Successful builds are deduplicated to their earliest record. Null and negative queue or build times count
    as 0. Builds whose first result precedes their end time are excluded from the percentiles.
    """
    build_seconds = F.greatest("queue_seconds", F.lit(0.0)) + F.greatest(
        "duration_seconds", F.lit(0.0)
    )
    build_record = F.struct(
        "build_ts", "platform", build_seconds.alias("build_seconds")
    )
    distinct_builds = (
        builds.where("success")
        .dropna(subset=["event_id", "build_ts"])
        .groupBy("event_id")
        .agg(F.min(build_record).alias("first"))
        .select("event_id", "first.*", utc_date("first.build_ts").alias("build_date"))
    )
    first_results = runs.groupBy(F.col("build_event_id").alias("event_id")).agg(
        F.min("test_ts").alias("result_ts")
    )

    seconds_to_result = seconds_between("build_ts", "result_ts")
    latencies = distinct_builds.join(first_results, "event_id", "left").withColumn(
        "feedback",
        F.when(seconds_to_result >= 0, F.col("build_seconds") + seconds_to_result),
    )
    keys = ["build_date", "platform"]
    percentiles = {"p50_feedback_seconds": 0.5, "p95_feedback_seconds": 0.95}
    daily_stats = exact_percentiles(
        latencies,
        keys,
        "feedback",
        percentiles,
        {"timed_builds": F.isnotnull("feedback")},
    )
    return daily_stats.select(
        *keys,
        F.col("row_count").alias("successful_builds"),
        "timed_builds",
        *percentiles
    )


@job
def build_feedback_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how long it takes from queueing a build to its first test result."""
    return compute_feedback_times(
        read_staged_builds(spark, data_dir), read_staged_runs(spark, data_dir)
    )
