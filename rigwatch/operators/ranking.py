"""Assign row numbers without shuffling all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.operators.joins import prepare_lookup, null_safe_join
from rigwatch.workspace import eager_checkpoint

# monotonically_increasing_id stores the row counter in this many low bits, with the partition ID above them.
_COUNTER_BITS = 33


def nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort keys, used as the tie-breaker in every ranking."""
    return [F.asc_nulls_last(name) for name in names]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], share_of: str | None = None
) -> DataFrame:
    """Sort by ``order_by`` and prepend a 1-based ``position`` column.

    With ``share_of``, each row also gets the ``cumulative_share`` of that column's total.

    The sort range-partitions the rows. Each partition numbers its own rows, and only one total per
    partition is collected to convert local row numbers to global ones. The checkpoint pins the
    range boundaries, which a recomputation would resample.
    """
    sorted_df = eager_checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _COUNTER_BITS).cast("int")
    row_offset, _ = _compute_partition_offsets(sorted_df, partition_id, F.count("*"))
    position = (
        row_offset.cast("bigint") + F.col("_id") % 2**_COUNTER_BITS + 1
    ).alias("position")
    if share_of is None:
        return sorted_df.select(position, *df.columns)

    sum_offset, total = _compute_partition_offsets(
        sorted_df, partition_id, F.sum(share_of)
    )
    cumulative_sum = sum_offset + F.sum(share_of).over(
        Window.partitionBy(partition_id).orderBy("_id")
    )
    share = F.try_divide(cumulative_sum, F.lit(total)).alias("cumulative_share")
    return sorted_df.select(position, *df.columns, share).orderBy("position")


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` within each group, for groups of any size."""
    numbered = with_row_number(df, [*keys, *order_by])
    group_starts = numbered.groupBy(*keys).agg(F.min("position").alias("_start"))
    return null_safe_join(numbered, prepare_lookup(group_starts), keys).select(
        *df.columns, (F.col("position") - F.col("_start") + 1).alias("position")
    )


def get_top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with ``position`` prepended. Only these rows reach the unpartitioned window."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def get_top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows with their ``position``. Spark also applies the limit before the shuffle."""
    numbered = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.where(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("bigint")
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, partition_id: Column, agg_expr: Column
) -> tuple[Column, float]:
    """Return the sum of ``agg_expr`` over each row's preceding partitions, and the grand total."""
    totals = dict(sorted_df.groupBy(partition_id).agg(agg_expr).collect())
    prefix_sums = list(
        accumulate(
            (totals.get(i) or 0 for i in range(max(totals, default=0) + 1)), initial=0
        )
    )
    # One JSON string literal is far cheaper to pass to Spark than thousands of numeric literals.
    return (
        F.from_json(F.lit(json.dumps(prefix_sums)), "array<double>")[partition_id],
        prefix_sums[-1],
    )
