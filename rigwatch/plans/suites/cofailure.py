"""Find suites that fail on the same builds, which suggests a shared root cause or redundant tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators.components import connected_components
from rigwatch.operators.joins import prepare_lookup, with_join_hint
from rigwatch.operators.overlap import count_shared_groups
from rigwatch.plans.warehouse.staging import read_staged_runs
from rigwatch.registry import job
from rigwatch.workspace import eager_checkpoint


def find_cofailing_pairs(runs: DataFrame) -> DataFrame:
    """Return suite pairs that failed on a common build, with the Jaccard similarity of their failed builds."""
    failures, suite_counts = _get_failures_and_suite_counts(runs)
    return _compute_jaccard_similarities(failures, suite_counts, min_builds=1)


def find_cofailing_groups(
    runs: DataFrame, min_builds: int = 2, min_jaccard: float = 0.01
) -> DataFrame:
    """Group failing suites into connected components of similar pairs. The group ID is the minimum suite name."""
    failures, suite_counts = _get_failures_and_suite_counts(runs)
    edges = _compute_jaccard_similarities(failures, suite_counts, min_builds).where(
        F.col("jaccard") >= min_jaccard
    )
    components = connected_components(
        edges.select("suite_a", "suite_b")
    ).withColumnRenamed("node", "suite")
    joined = suite_counts.join(components, "suite", "left")
    assignments = eager_checkpoint(
        joined.withColumn("component", F.coalesce("component", "suite"))
    )
    groups = assignments.groupBy("component").agg(
        F.min("suite").alias("group_id"), F.count("*").alias("group_size")
    )
    return assignments.join(prepare_lookup(groups), "component").select(
        "suite", "group_id", "group_size", "failed_builds"
    )


def _get_failures_and_suite_counts(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct (build, suite) failures and their count per suite. A passing rerun does not clear a failure."""
    failures = eager_checkpoint(
        runs.where(~F.col("passed"))
        .select("build_event_id", "suite")
        .dropna()
        .distinct()
    )
    return failures, eager_checkpoint(
        failures.groupBy("suite").agg(F.count("*").alias("failed_builds"))
    )


def _compute_jaccard_similarities(
    failures: DataFrame, suite_counts: DataFrame, min_builds: int
) -> DataFrame:
    pairs = count_shared_groups(failures.toDF("group", "item"), min_builds).toDF(
        "suite_a", "suite_b", "builds_both"
    )
    totals = with_join_hint(suite_counts)
    union_size = F.col("builds_a") + F.col("builds_b") - F.col("builds_both")
    return (
        pairs.join(totals.toDF("suite_a", "builds_a"), "suite_a")
        .join(totals.toDF("suite_b", "builds_b"), "suite_b")
        .select("suite_a", "suite_b", "builds_a", "builds_b", "builds_both")
        .withColumn("jaccard", F.col("builds_both") / union_size)
    )


@job
def suite_cofailure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of suites that fail on the same builds."""
    return find_cofailing_pairs(read_staged_runs(spark, data_dir))


@job
def cofailure_suite_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suites that fail together, directly or transitively, so that each group is triaged once."""
    return find_cofailing_groups(read_staged_runs(spark, data_dir))
