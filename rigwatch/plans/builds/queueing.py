"""Build queue time analysis: daily trends, per-commit impact and change point detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.defaults import MAIN_BRANCH, WEEK_DAYS
from rigwatch.functions.rates import sum_where
from rigwatch.functions.times import DAY, to_micros, period_index, shift_timestamp
from rigwatch.operators.joins import union_tables
from rigwatch.operators.percentiles import exact_percentiles
from rigwatch.operators.running import running_sum, time_slice, with_running_aggregates
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.registry import job
from rigwatch.workspace import eager_checkpoint

_MIN_COMPARABLE_SECONDS = 0.001
_PROBE_STEPS = [-1, 0, 1]


def compute_queue_trend(builds: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Return daily queue time per platform, with the previous day's mean and the slope over the trailing ``days``."""
    keys = ["platform", "build_date"]
    valid_builds = builds.dropna(subset=["build_ts", "queue_seconds"])
    daily_stats = exact_percentiles(
        valid_builds, keys, "queue_seconds", {"p95_queue_seconds": 0.95}
    )

    day_number = F.unix_date("build_date")
    platform_window = Window.partitionBy("platform").orderBy(day_number)
    return daily_stats.select(
        *keys,
        F.col("row_count").alias("build_count"),
        F.col("mean").alias("avg_queue_seconds"),
        "p95_queue_seconds",
        F.max("mean")
        .over(platform_window.rangeBetween(-1, -1))
        .alias("previous_day_avg"),
        F.regr_slope("mean", day_number)
        .over(platform_window.rangeBetween(-days, 0))
        .alias("slope_7d"),
    )


def compare_queue_around_commits(
    builds: DataFrame, branch: str = MAIN_BRANCH, span: timedelta = DAY
) -> DataFrame:
    """Compare mean queue time per platform in the ``span`` before and after each commit's first build on ``branch``.

    A range join of commits to builds would be quadratic. Instead, time is bucketed into blocks of
    one span. Any span-length interval is then the tail of one block plus the head of the next, and
    both come from running totals at three probe timestamps per commit.
    """

    def sum_over_span(metric: str, start_step: int) -> Column:
        step = F.col("step")
        return sum_where(step == start_step, f"tail_{metric}") + sum_where(
            step == start_step + 1, f"head_{metric}"
        )

    commit_stats = (
        _compute_probe_totals(builds, branch, span)
        .groupBy("platform", "commit_sha", "changed_at")
        .agg(
            sum_over_span("builds", -1).alias("builds_before"),
            sum_over_span("builds", 0).alias("builds_after"),
            F.try_divide(
                sum_over_span("waited", -1), sum_over_span("builds", -1)
            ).alias("avg_queue_before"),
            F.try_divide(sum_over_span("waited", 0), sum_over_span("builds", 0)).alias(
                "avg_queue_after"
            ),
        )
    )
    before = F.col("avg_queue_before")
    after = F.col("avg_queue_after")
    return commit_stats.withColumn(
        "queue_ratio", F.when(before >= _MIN_COMPARABLE_SECONDS, after / before)
    )


def _compute_probe_totals(builds: DataFrame, branch: str, span: timedelta) -> DataFrame:
    """Sum builds and queue time over the block's head and tail at each probe, ``step`` spans from its commit."""
    valid_builds = builds.dropna(subset=["build_ts", "platform"])
    queue_totals = (
        valid_builds.where(F.isnotnull("queue_seconds"))
        .groupBy("platform", F.col("build_ts").alias("instant"))
        .agg(F.count("*").alias("builds"), F.sum("queue_seconds").alias("waited"))
    )
    probes = (
        valid_builds.where((F.col("branch") == branch) & F.isnotnull("commit_sha"))
        .groupBy("platform", "commit_sha")
        .agg(F.min("build_ts").alias("changed_at"))
        .withColumn("step", F.explode(F.lit(_PROBE_STEPS).cast("array<bigint>")))
        .withColumn(
            "instant",
            F.timestamp_micros(
                F.unix_micros("changed_at") + F.col("step") * to_micros(span)
            ),
        )
    )
    aggregates = {}
    for metric in ("builds", "waited"):
        aggregates[f"head_{metric}"] = running_sum(F.col(metric))
        aggregates[f"tail_{metric}"] = running_sum(F.col(metric)).from_the_end()
    timeline = union_tables(queue_totals, probes).withColumn(
        "block", period_index("instant", span)
    )
    probe_times = F.explode(
        F.array(*(shift_timestamp("build_ts", step * span) for step in _PROBE_STEPS))
    )
    slice_id = time_slice(valid_builds.select(probe_times.alias("instant")), "instant")
    # Probe rows have a null build count, so they sort before builds with the same timestamp.
    running_totals = with_running_aggregates(
        timeline, ["platform", "block"], ["instant", "builds"], slice_id, aggregates
    )
    return running_totals.where(F.isnotnull("step"))


def segment_queue_history(
    builds: DataFrame, min_dates: int = 3, min_ratio: float = 1.2
) -> DataFrame:
    """Split each platform's history into segments of stable queue time using binary segmentation.

    Each iteration processes all segments of all platforms at once, on one row per platform and date.
    """
    daily_totals = (
        builds.dropna(subset=["build_ts", "platform"])
        .where(F.col("queue_seconds") > 0)
        .groupBy("platform", "build_date")
        .agg(F.count("*").alias("builds"), F.sum("queue_seconds").alias("waited"))
        .withColumn("cut_after", F.lit(None).cast("date"))
    )
    while True:
        daily_totals = eager_checkpoint(
            _split_segments(daily_totals, min_dates, min_ratio)
        )
        if daily_totals.where("moved").isEmpty():
            break
    segments = daily_totals.groupBy("platform", "cut_after").agg(
        F.min("build_date").alias("first_date"),
        F.max("build_date").alias("last_date"),
        F.sum("builds").alias("build_count"),
        (F.sum("waited") / F.sum("builds")).alias("avg_queue_seconds"),
    )
    return segments.drop("cut_after")


def _split_segments(
    daily_totals: DataFrame, min_dates: int, min_ratio: float
) -> DataFrame:
    """Apply each segment's best split if it meets ``min_ratio``. Segments are keyed by split date (``cut_after``)."""
    segment_window = Window.partitionBy("platform", "cut_after").orderBy("build_date")
    left = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    right = segment_window.rowsBetween(1, Window.unboundedFollowing)
    n_left, n_right = (
        F.sum("builds").over(frame).cast("double") for frame in (left, right)
    )
    avg_left = F.sum("waited").over(left) / n_left
    avg_right = F.sum("waited").over(right) / n_right
    candidate = F.when(
        F.least(F.count("*").over(left), F.count("*").over(right)) >= min_dates,
        F.struct(
            (
                -F.round(
                    F.abs(avg_left - avg_right)
                    * F.sqrt(n_left * n_right)
                    / (n_left + n_right),
                    6,
                )
            ).alias("negated_contrast"),
            "build_date",
            F.round(
                F.greatest(avg_left, avg_right) / F.least(avg_left, avg_right), 6
            ).alias("ratio"),
        ),
    )
    best_split = F.min("candidate").over(Window.partitionBy("platform", "cut_after"))
    is_reassigned = (F.col("best.ratio") >= min_ratio) & (
        F.col("build_date") > F.col("best.build_date")
    )
    cut_after = F.when(is_reassigned, F.col("best.build_date")).otherwise(
        F.col("cut_after")
    )
    scored = daily_totals.withColumn("candidate", candidate).withColumn(
        "best", best_split
    )
    return scored.withColumns({"cut_after": cut_after, "moved": is_reassigned}).drop(
        "candidate", "best"
    )


@job
def queue_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily queue time trend for each platform."""
    return compute_queue_trend(read_staged_builds(spark, data_dir))


@job
def queue_time_around_change(
    spark: SparkSession, data_dir: str, branch: str = MAIN_BRANCH
) -> DataFrame:
    """Compare queue time in the day before and the day after each commit reached the main branch."""
    return compare_queue_around_commits(read_staged_builds(spark, data_dir), branch)


@job
def queue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each platform's daily queue time."""
    return segment_queue_history(read_staged_builds(spark, data_dir))
