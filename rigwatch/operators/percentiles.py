"""Exact percentiles for groups of any size.

Spark's built-in ``percentile`` holds all distinct values of a group in the memory of one task. Here
rows are reduced to a histogram before the first shuffle, and the histogram is split into value bands
about 3% wide. Per-band counts identify the few bands that contain a target rank; only those are sorted.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rigwatch.functions.rates import sum_where
from rigwatch.operators.joins import prepare_lookup, null_safe_join

_BANDS_PER_LOG_UNIT = 32
_GROUP_BUCKETS = 4096
_HOT_GROUP_BIN_THRESHOLD = 100_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    counts: Mapping[str, Column] | None = None,
    *,
    many_groups: bool = False,
) -> DataFrame:
    """Return one row per group with ``keys``, ``row_count``, ``mean``, the ``counts`` and the percentiles.

    ``fractions`` maps output column names to percentile fractions. Each is interpolated linearly at position
    ``fraction * (n - 1)`` among the group's n non-null values, and is null if there are none.
    ``counts`` maps output column names to conditions whose matching rows are counted in the same scan.

    A small group has nearly as many bands as values. With ``many_groups``, only hot groups are split into
    bands and the rest are fully sorted, giving the same result with fewer shuffles. This computes the size
    of every group first, so filter ``df`` rather than the result.
    """
    counts = counts or {}
    # As grouping keys the conditions cannot be pruned, so all consumers reuse one shuffle of the histogram.
    histogram = df.groupBy(*keys, *_bin_columns(value_col, counts)).agg(
        F.count("*").alias("_rows")
    )
    if not many_groups:
        return _percentiles_by_bands(histogram, keys, fractions, counts)
    regular, hot = _split_off_hot_groups(histogram, keys)
    return _percentiles_by_sorting(regular, keys, fractions, counts).unionByName(
        _percentiles_by_bands(hot, keys, fractions, counts)
    )


def histogram_percentiles(
    bins: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute :func:`exact_percentiles` for rows weighted by a ``count`` column. Values may repeat.

    ``bins`` is read twice, and fully shuffled only if there are too many target bands to broadcast.
    This suits a materialized histogram whose rows are exploded into several overlapping groups.
    """
    counts = counts or {}
    histogram = _with_band(
        bins.select(
            *keys, *_bin_columns(value_col, counts), F.col("count").alias("_rows")
        )
    )
    target_bands = prepare_lookup(
        _find_target_bands(histogram, keys, fractions.values(), counts)
    )
    target_bins = null_safe_join(histogram, target_bands, [*keys, "_band"]).groupBy(
        *target_bands.columns, "_value"
    )
    return _extract_percentiles(
        target_bins.agg(F.sum("_rows").alias("_rows")), keys, fractions, counts
    )


def _split_off_hot_groups(
    histogram: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the histogram into groups small enough to sort in one task and hot groups.

    Sizes are computed over a fixed number of hash buckets, which bounds the broadcast. A bucket is hot if its
    bin count exceeds twice the average plus ``_HOT_GROUP_BIN_THRESHOLD``, so the limit scales with the table.
    """
    bucketed = histogram.withColumn(
        "_bucket", F.xxhash64(*keys).bitwiseAND(_GROUP_BUCKETS - 1)
    )
    # _rows is always positive. Referencing it lets this count reuse the histogram's shuffle instead of rescanning.
    bucket_sizes = bucketed.groupBy("_bucket").agg(
        F.count_if(F.col("_rows") > 0).alias("_bins")
    )
    avg_size = bucket_sizes.agg(F.sum("_bins") / _GROUP_BUCKETS).scalar()
    hot_buckets = bucket_sizes.where(
        F.col("_bins") > 2 * avg_size + _HOT_GROUP_BIN_THRESHOLD
    ).select(F.col("_bucket").alias("_hot_bucket"))
    flagged = bucketed.join(
        F.broadcast(hot_buckets), F.col("_bucket") == F.col("_hot_bucket"), "left"
    )
    is_hot = F.isnotnull("_hot_bucket")
    return flagged.where(~is_hot).select(*histogram.columns), flagged.where(
        is_hot
    ).select(*histogram.columns)


def _percentiles_by_sorting(
    histogram: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    counts: Collection[str],
) -> DataFrame:
    """Compute percentiles with one shuffle and one sort, processing each group in a single task."""
    # Sort by band first so that NaN gets the same rank as it does in a banded group.
    order_by = ["_band", "_value"]
    row_count = F.col("_rows")
    bins = _with_band(histogram.repartition(*keys)).select(
        *keys,
        *order_by,
        row_count.alias("row_count"),
        F.when(F.isnotnull("_value"), row_count).otherwise(0).alias("_values"),
        (F.col("_value") * row_count).alias("_total"),
        *(
            F.when(F.col(f"_is_{name}"), row_count).otherwise(0).alias(name)
            for name in counts
        ),
    )
    # Window functions reuse the sort, whereas an aggregation would also hold hash tables in memory.
    value_window = Window.partitionBy(*keys).orderBy(*order_by)
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentiles = {
        name: _interpolate_percentile(fraction, group_window)
        for name, fraction in fractions.items()
    }
    return (
        _filter_to_target_ranks(bins, keys, order_by, fractions.values(), counts)
        .withColumn("_rows_through", F.col("_rows_below") + F.col("_values"))
        .withColumns({**percentiles, "_place": F.row_number().over(value_window)})
        .where(F.col("_place") == 1)
        .select(*keys, "row_count", "mean", *counts, *percentiles)
    )


def _percentiles_by_bands(
    histogram: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    counts: Collection[str],
) -> DataFrame:
    """Compute percentiles for groups of any size, distributing each group across tasks."""
    banded = _with_band(histogram)
    target_bands = _find_target_bands(banded, keys, fractions.values(), counts)
    return _extract_percentiles(
        null_safe_join(banded, target_bands, [*keys, "_band"]), keys, fractions, counts
    )


def _bin_columns(value_col: str, counts: Mapping[str, Column]) -> list[Column]:
    return [
        F.col(value_col).alias("_value"),
        *(condition.alias(f"_is_{name}") for name, condition in counts.items()),
    ]


def _with_band(histogram: DataFrame) -> DataFrame:
    """Add a log-scale band index that is non-decreasing in the value."""
    return histogram.withColumn(
        "_band",
        F.floor(F.signum("_value") * F.log1p(F.abs("_value")) * _BANDS_PER_LOG_UNIT),
    )


def _find_target_bands(
    histogram: DataFrame,
    keys: Sequence[str],
    fractions: Iterable[float],
    counts: Collection[str],
) -> DataFrame:
    """Return the bands that contain a target rank, each with its rank offset and group totals."""
    bands = histogram.groupBy(*keys, "_band").agg(
        F.sum("_rows").alias("row_count"),
        sum_where(F.isnotnull("_value"), "_rows").alias("_values"),
        F.sum(F.col("_value") * F.col("_rows")).alias("_total"),
        *(sum_where(F.col(f"_is_{name}"), "_rows").alias(name) for name in counts),
    )
    return _filter_to_target_ranks(bands, keys, ["_band"], fractions, counts).drop(
        "_values"
    )


def _filter_to_target_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fractions: Iterable[float],
    counts: Collection[str],
) -> DataFrame:
    """Keep the bands or bins that contain a target rank, adding their rank offsets and group totals."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.select(
        *keys,
        *order_by,
        "_values",
        (F.sum("_values").over(cumulative_window) - F.col("_values")).alias(
            "_rows_below"
        ),
        F.sum("_values").over(group_window).alias("_group_values"),
        F.try_divide(
            F.sum("_total").over(group_window), F.sum("_values").over(group_window)
        ).alias("mean"),
        *(
            F.sum(name).over(group_window).alias(name)
            for name in ("row_count", *counts)
        ),
    )
    is_target = F.col("_group_values") == 0
    for fraction in fractions:
        position = (F.col("_group_values") - 1) * fraction
        is_target |= (F.ceil(position) >= F.col("_rows_below")) & (
            position < F.col("_rows_below") + F.col("_values")
        )
    return ranked.where(is_target)


def _extract_percentiles(
    target_bins: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    counts: Iterable[str],
) -> DataFrame:
    """Rank the values within the target bands and interpolate each percentile from its bounding values."""
    band_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = target_bins.withColumn(
        "_rows_through", F.col("_rows_below") + F.sum("_rows").over(band_window)
    )
    return ranked.groupBy(*keys, "row_count", "mean", *counts).agg(
        *(
            _interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )


def _interpolate_percentile(
    fraction: float, window: WindowSpec | None = None
) -> Column:
    """Interpolate a percentile from ranked histogram rows that include both of its bounding values.

    Returns an aggregate expression, or a window expression if ``window`` is given.
    """
    position = (F.col("_group_values") - 1) * fraction
    lower = F.min(F.when(F.col("_rows_through") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("_rows_through") > F.ceil(position), F.col("_value")))
    weight = F.max(position - F.floor(position))
    if window is not None:
        lower = lower.over(window)
        upper = upper.over(window)
        weight = weight.over(window)
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
