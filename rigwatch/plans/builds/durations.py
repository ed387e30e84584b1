"""Exact build duration statistics: trailing percentiles, drill-down rollups and per-device outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import WEEK_DAYS
from rigwatch.functions.rates import is_true
from rigwatch.operators.joins import prepare_lookup, null_safe_join
from rigwatch.operators.percentiles import histogram_percentiles
from rigwatch.operators.trailing import explode_trailing_window
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.registry import job
from rigwatch.schema import DEVICE_KEY
from rigwatch.workspace import eager_checkpoint

# Scale factor and standard outlier threshold for the Iglewicz and Hoaglin modified z-score.
_MODIFIED_Z_SCALE = 0.6745
_OUTLIER_THRESHOLD = 3.5

_CUBE_DIMENSIONS = ("build_date", *DEVICE_KEY)


def compute_trailing_percentiles(builds: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Compute median and p95 duration per platform over each build date and the preceding ``days`` days."""
    keys = ["platform", "build_date"]
    valid_builds = builds.dropna(subset=["build_ts", "duration_seconds"])
    histogram = eager_checkpoint(
        valid_builds.groupBy(*keys, "duration_seconds").count()
    )
    trailing_histogram = explode_trailing_window(histogram, "build_date", days)

    percentiles = {"p50_duration_seconds": 0.5, "p95_duration_seconds": 0.95}
    same_day_counts = {"own_builds": F.col("days_ago") == 0}
    trailing_stats = histogram_percentiles(
        trailing_histogram, keys, "duration_seconds", percentiles, same_day_counts
    )
    return trailing_stats.where(F.col("own_builds") > 0).select(
        *keys, F.col("row_count").alias("build_count"), *percentiles
    )


def compute_health_cube(builds: DataFrame) -> DataFrame:
    """Build health for each of the eight subsets of date, platform and hardware.

    ``rollup_level`` adds 4, 2 and 1 for each of the three that is left out. Neither a percentile
    nor a distinct count can be combined from finer results, so the cube is taken over what they
    are made from: the finest groups' histograms and their distinct commits.
    """
    keys = ["rollup_level", *_CUBE_DIMENSIONS]
    outcomes = {
        "succeeded": is_true("success"),
        "unsigned": is_true("success") & ~is_true("signing_ok"),
    }
    histogram = eager_checkpoint(
        builds.groupBy(
            *_CUBE_DIMENSIONS, "duration_seconds", "success", "signing_ok"
        ).count()
    )
    health_stats = histogram_percentiles(
        _explode_rollup_levels(histogram),
        keys,
        "duration_seconds",
        {"p95_duration_seconds": 0.95},
        outcomes,
    )
    # Repartition by commit so that all rollup levels can be deduplicated without another shuffle.
    distinct_commits = (
        builds.select(*_CUBE_DIMENSIONS, "commit_sha")
        .distinct()
        .repartition("commit_sha")
    )
    commit_counts = (
        _explode_rollup_levels(distinct_commits)
        .distinct()
        .groupBy(*keys)
        .agg(F.count("commit_sha").alias("commit_count"))
    )
    return null_safe_join(health_stats, commit_counts, keys).select(
        *keys,
        F.col("row_count").alias("build_count"),
        "commit_count",
        (F.col("succeeded") / F.col("row_count")).alias("success_rate"),
        F.try_divide("unsigned", "succeeded").alias("unsigned_rate"),
        "p95_duration_seconds",
    )


def _explode_rollup_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``rollup_level``, setting the rolled-up dimensions to null."""
    exploded = df.withColumn(
        "rollup_level", F.explode(F.lit(list(range(2 ** len(_CUBE_DIMENSIONS)))))
    )
    is_grouped = {
        name: F.getbit("rollup_level", F.lit(bit)) == 0
        for bit, name in enumerate(reversed(_CUBE_DIMENSIONS))
    }
    return exploded.withColumns(
        {name: F.when(condition, F.col(name)) for name, condition in is_grouped.items()}
    )


def find_slow_builds(
    builds: DataFrame, z_threshold: float = _OUTLIER_THRESHOLD
) -> DataFrame:
    """Find slow outliers by modified z-score, using each device's median and median absolute deviation."""
    valid_builds = builds.where(F.col("duration_seconds") > 0)
    histogram = eager_checkpoint(
        valid_builds.groupBy(*DEVICE_KEY, "duration_seconds").count()
    )
    medians = histogram_percentiles(
        histogram, DEVICE_KEY, "duration_seconds", {"median_seconds": 0.5}
    )

    residual = F.col("duration_seconds") - F.col("median_seconds")
    deviations = null_safe_join(
        histogram, prepare_lookup(medians), DEVICE_KEY
    ).withColumn("deviation", F.abs(residual))
    baselines = histogram_percentiles(
        deviations, [*DEVICE_KEY, "median_seconds"], "deviation", {"mad_seconds": 0.5}
    )
    return (
        null_safe_join(
            valid_builds,
            prepare_lookup(baselines.where(F.col("mad_seconds") > 0)),
            DEVICE_KEY,
        )
        .select(
            "event_id",
            "build_ts",
            *DEVICE_KEY,
            "duration_seconds",
            "median_seconds",
            "mad_seconds",
        )
        .withColumn("score", _MODIFIED_Z_SCALE * residual / F.col("mad_seconds"))
        .where(F.col("score") > z_threshold)
    )


@job
def rolling_build_p95(
    spark: SparkSession, data_dir: str, days: int = WEEK_DAYS
) -> DataFrame:
    """Track each platform's exact median and p95 build duration over a trailing week."""
    return compute_trailing_percentiles(read_staged_builds(spark, data_dir), days)


@job
def build_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute success, signing and p95 duration for every drill-down by date, platform and hardware."""
    return compute_health_cube(read_staged_builds(spark, data_dir))


@job
def slow_build_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List builds that hung or were abnormally slow relative to their device's baseline."""
    return find_slow_builds(read_staged_builds(spark, data_dir))
