"""Cluster suite-device pairs by their behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.rates import is_false, share
from rigwatch.plans.warehouse.staging import read_staged_runs
from rigwatch.registry import job
from rigwatch.schema import SUITE_DEVICE_KEY
from rigwatch.workspace import eager_checkpoint

NUM_CLUSTERS = 4

_FEATURE_COLUMNS = ("failure_rate", "flake_rate", "crash_rate", "avg_duration_seconds")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2)


def compute_suite_profiles(runs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Compute failure, flake and crash rates and mean duration per suite-device pair with at least ``min_runs`` runs."""
    profiles = (
        runs.where(F.col("duration_seconds") > 0)
        .groupBy(*SUITE_DEVICE_KEY)
        .agg(
            F.count("*").alias("runs"),
            share(is_false("passed")).alias("failure_rate"),
            share("flaky").alias("flake_rate"),
            share("crash_on_test").alias("crash_rate"),
            F.avg("duration_seconds").alias("avg_duration_seconds"),
        )
    )
    return profiles.where(F.col("runs") >= min_runs).drop("runs")


def with_clusters(profiles: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a k-means ``cluster_id``. Features are standardised first to give them equal weight."""
    profiles = eager_checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(F.array(*_standardise_features(profiles)))
    )
    # The default block solver fails if there are fewer distinct points than clusters.
    models = (
        KMeans(k=clusters, seed=seed, maxIter=50, tol=0.01, solver="row").fit(points)
        for seed in _SEEDS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(
        *profiles.columns, F.col("prediction").alias("cluster_id")
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
    ]


@job
def cluster_suite_profiles(
    spark: SparkSession, data_dir: str, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster suite-device pairs by failure rate, flake rate, crash rate and mean duration."""
    return with_clusters(
        compute_suite_profiles(read_staged_runs(spark, data_dir)), clusters
    )
