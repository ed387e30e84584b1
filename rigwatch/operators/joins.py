"""Join and union helpers for tables with null or skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.workspace import eager_checkpoint

BROADCAST_LIMIT_SETTING = "spark.rigwatch.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_ROW_OVERHEAD_BYTES = 32
_FILTER_WORDS = 2**20


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal like ``groupBy`` does. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def choose_join_strategy(lookup: DataFrame) -> str:
    """Return the hint for joining a lookup table with unique keys to a large, possibly skewed table.

    If the lookup's estimated size is within the limit, it is broadcast and the large side is never
    shuffled. Otherwise both sides are shuffled directly into a sort-merge join, the plan shape that
    lets adaptive query execution split a skewed partition across tasks.
    """
    limit = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    row_bytes = (
        F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        + _ROW_OVERHEAD_BYTES
    )
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return "broadcast" if total_bytes <= limit else "merge"


def with_join_hint(lookup: DataFrame) -> DataFrame:
    """Apply the hint from :func:`choose_join_strategy` to an already materialised lookup table."""
    return lookup.hint(choose_join_strategy(lookup))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it is computed only once, then apply :func:`with_join_hint`."""
    return with_join_hint(eager_checkpoint(df))


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``key`` occurs in ``keys_df``, plus some false positives.

    Uses a Bloom filter with one hash function. The broadcast table has at most ``_FILTER_WORDS``
    rows regardless of the number of keys; more keys only increase the false positive rate.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), _FILTER_WORDS).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(key), 64).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.where(F.col("_bits").bitwiseAND(bit_mask) != 0).select(*df.columns)
