"""Two-stage aggregation for mergeable sketches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_LANES = 256

# A partial aggregate expression and the function that merges its results.
MergeableAggregate = tuple[Column, Callable[[str], Column]]


def aggregate_in_two_stages(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Aggregate by ``keys`` with salting, for aggregates whose partial results are large.

    Every map task emits a sketch per group, and a plain aggregation would shuffle all of a hot
    group's sketches to one task. Salting by partition ID spreads the first merge across tasks.
    """
    salt = F.spark_partition_id() % _MERGE_LANES
    partials = df.groupBy(*keys, salt).agg(
        *(agg_expr.alias(name) for name, (agg_expr, _) in aggregates.items())
    )
    return partials.groupBy(*keys).agg(
        *(merge(name).alias(name) for name, (_, merge) in aggregates.items())
    )
