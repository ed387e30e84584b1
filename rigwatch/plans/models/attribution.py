"""Attribute flakiness to suites and devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.rates import ratio
from rigwatch.operators.joins import choose_join_strategy, union_tables
from rigwatch.plans.warehouse.staging import read_staged_runs
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY, SUITE_DEVICE_KEY
from rigwatch.workspace import eager_checkpoint

ITERATIONS = 20

_SUITE_KEY = ("suite",)
_ITERATIONS_PER_CHECKPOINT = 2


def fit_flake_factors(runs: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit ``flake rate = overall rate * suite factor * device factor`` by iterative proportional fitting.

    A suite that only looks flaky because it runs on a flaky device converges to a factor near 1. The
    runs are scanned once; the iterations use counts aggregated by suite and device.
    """
    run_counts = eager_checkpoint(
        runs.dropna(subset=list(SUITE_DEVICE_KEY))
        .groupBy(*SUITE_DEVICE_KEY)
        .agg(F.count("*").alias("run_count"), F.count_if("flaky").alias("flaky_runs"))
    )
    overall_rate = run_counts.agg(
        ratio(F.sum("flaky_runs"), F.sum("run_count"))
    ).first()[0]
    agg_exprs = (
        F.sum("run_count").alias("run_count"),
        F.sum("flaky_runs").alias("flaky_runs"),
        ratio(
            F.sum("flaky_runs"),
            F.sum(overall_rate * F.col("run_count") * F.col("factor")),
        ).alias("factor"),
    )
    # Factor table sizes are constant across iterations, so choose each join strategy once.
    unweighted = run_counts.withColumn("factor", F.lit(1.0))
    join_strategies = {
        keys: choose_join_strategy(unweighted.groupBy(*keys).agg(*agg_exprs))
        for keys in (_SUITE_KEY, DEVICE_KEY)
    }

    def refit_factors(
        group_keys: tuple[str, ...],
        fixed_factors: DataFrame,
        join_keys: tuple[str, ...],
    ) -> DataFrame:
        factors = fixed_factors.select(*join_keys, "factor").hint(
            join_strategies[join_keys]
        )
        return (
            run_counts.join(factors, list(join_keys))
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )

    suites = unweighted.groupBy(*_SUITE_KEY).agg(*agg_exprs)
    for iteration in range(2, iterations + 1):
        suites = refit_factors(
            _SUITE_KEY, refit_factors(DEVICE_KEY, suites, _SUITE_KEY), DEVICE_KEY
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            suites = eager_checkpoint(suites)
    devices = refit_factors(DEVICE_KEY, suites, _SUITE_KEY)

    combined = union_tables(
        suites.withColumn("factor_kind", F.lit("suite")),
        devices.withColumn("factor_kind", F.lit("device")),
    )
    return combined.select(
        "factor_kind", *SUITE_DEVICE_KEY, "run_count", "flaky_runs", "factor"
    )


@job
def flake_factor_attribution(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Attribute flakiness to suites and devices by fitting one factor for each."""
    return fit_flake_factors(read_staged_runs(spark, data_dir), iterations)
