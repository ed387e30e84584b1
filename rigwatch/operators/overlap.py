"""Count the groups shared by each pair of items, without self-joining whole groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.operators.joins import prepare_lookup, with_join_hint
from rigwatch.workspace import eager_checkpoint

TILE_ITEMS = 64


def count_shared_groups(
    members: DataFrame, min_shared: int = 1, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with their ``shared`` group count, where it is at least ``min_shared``.

    ``members`` must have distinct, non-null rows of ``group`` and ``item``, and is read more than once.
    The result is exact. Three optimisations keep the work close to the size of the result:

    - groups with identical item sets are counted first and expanded into pairs only once;
    - groups larger than ``tile_items`` are split into tiles that are expanded by separate tasks;
    - when ``min_shared`` is 2 or more, prefix filtering skips expanding each item's largest group.
    """
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = eager_checkpoint(group_sizes.where(F.col("size") > tile_items))
    if large_groups.isEmpty():
        pair_counts = _sum_pair_counts(
            _generate_intra_tile_pairs(
                members.groupBy("group").agg(_collect_sorted_items())
            )
        )
    else:
        members_with_size = members.join(with_join_hint(large_groups), "group", "left")
        pair_counts = (
            _count_pairs_by_tile(members_with_size, tile_items)
            if min_shared < 2
            else _count_pairs_with_prefix_filter(members_with_size, tile_items)
        )
    return pair_counts.where(F.col("shared") >= min_shared)


def _count_pairs_with_prefix_filter(
    members_with_size: DataFrame, tile_items: int
) -> DataFrame:
    """Return exact counts for a superset of the pairs that share two or more groups.

    Each item's largest group is excluded from pair generation. Of a pair's two excluded groups, only
    the smaller can contain both items, so the pair is still found in another group and a single lookup
    completes its count.
    """
    large_group_members = members_with_size.where(F.isnotnull("size"))
    largest_groups = eager_checkpoint(
        large_group_members.groupBy("item").agg(
            F.max(F.struct("size", "group")).alias("widest")
        )
    )
    prefix_members = members_with_size.join(
        largest_groups.select("item", "widest.group"), ["group", "item"], "left_anti"
    )
    lookup = with_join_hint(largest_groups)
    pairs = (
        _count_pairs_by_tile(prefix_members, tile_items)
        .join(lookup.toDF("item_a", "widest_a"), "item_a", "left")
        .join(lookup.toDF("item_b", "widest_b"), "item_b", "left")
    )
    largest_a = F.col("widest_a")
    largest_b = F.col("widest_b")
    join_keys = {
        "group": F.least(largest_a, largest_b)["group"],
        "item": F.when(
            F.isnull(largest_b) | (largest_a <= largest_b), F.col("item_b")
        ).otherwise(F.col("item_a")),
    }
    joined = pairs.withColumns(join_keys).join(
        prepare_lookup(large_group_members), ["group", "item"], "left"
    )
    return joined.select(
        "item_a",
        "item_b",
        (F.col("shared") + F.isnotnull("size").cast("int")).alias("shared"),
    )


def _count_pairs_by_tile(members_with_size: DataFrame, tile_items: int) -> DataFrame:
    tile_count = F.coalesce(F.ceil(F.col("size") / tile_items), F.lit(1))
    tile = F.pmod(F.xxhash64("item"), tile_count)
    tiles = eager_checkpoint(
        members_with_size.groupBy(
            "group", tile_count.alias("tiles"), tile.alias("tile")
        ).agg(_collect_sorted_items())
    )
    return _sum_pair_counts(
        _generate_intra_tile_pairs(tiles).unionByName(_generate_cross_tile_pairs(tiles))
    )


def _generate_intra_tile_pairs(tiles: DataFrame) -> DataFrame:
    distinct_sets = (
        tiles.where(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("shared"))
    )
    exploded = distinct_sets.select("*", F.posexplode("items").alias("index", "item_a"))
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"), "shared")


def _generate_cross_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Generate the item pairs that span two tiles of the same group, from one row per tile pair."""
    replicated = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_pair_key = F.struct(
        "group", F.least("tile", "other"), F.greatest("tile", "other")
    ).alias("meeting")
    # A fixed partition count stops Spark from coalescing these small partitions before they are exploded.
    tile_pairs = (
        replicated.where(F.col("other") != F.col("tile"))
        .select(tile_pair_key, "items")
        .repartition(tiles.sparkSession.sparkContext.defaultParallelism, "meeting")
        .groupBy("meeting")
        .agg(F.collect_list("items").alias("sides"))
    )
    exploded = tile_pairs.select(
        F.explode(F.get("sides", 0)).alias("left"), F.get("sides", 1).alias("rights")
    )
    return exploded.withColumn("right", F.explode("rights")).select(
        F.least("left", "right").alias("item_a"),
        F.greatest("left", "right").alias("item_b"),
        F.lit(1).alias("shared"),
    )


def _collect_sorted_items() -> Column:
    return F.sort_array(F.collect_list("item")).alias("items")


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))
