"""Tests comparing reusable operators with pure Python references on random data with a hot key, nulls and ties."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rigwatch.functions.times import floor_divide
from rigwatch.operators.components import connected_components
from rigwatch.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    prepare_lookup,
    null_safe_join,
    choose_join_strategy,
    apply_bloom_filter,
)
from rigwatch.operators.overlap import count_shared_groups
from rigwatch.operators.percentiles import exact_percentiles, histogram_percentiles
from rigwatch.operators.ranking import (
    nulls_last,
    get_top_rows_per_group,
    with_group_row_number,
    with_row_number,
)
from rigwatch.operators.running import (
    running_max,
    running_min,
    running_sum,
    time_slice,
    with_running_aggregates,
)
from rigwatch.operators.sessions import aggregate_time_slots, with_session_start
from rigwatch.session import configured
from tests.comparison import assert_rows_equal, collect_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(7)
    values = [None, 0.0, -0.0, 5.0, 5.0, 1e-300, -1e12, 1e15]
    rows = [
        (
            rng.choice(["hot"] * 8 + [None, f"k{rng.randrange(40)}"]),
            n,
            rng.choice([*values, *[rng.gauss(0, 50)] * 8]),
        )
        for n in range(-500, 1500)
    ]
    return [*rows, ("only nulls", 2000, None), ("single", 2001, 3.5)]


@pytest.fixture(scope="module")
def table(spark, samples):
    return (
        spark.createDataFrame(samples, "key string, number bigint, value double")
        .repartition(5)
        .cache()
    )


def test_percentiles_match_numpy(table, samples):
    percentiles = {"least": 0.0, "p50": 0.5, "p95": 0.95, "greatest": 1.0}
    groups = defaultdict(list)
    for key, _, value in samples:
        groups[key].append(value)
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        quantiles = (
            np.quantile(non_null, list(percentiles.values())).tolist()
            if non_null
            else [None] * len(percentiles)
        )
        expected.append(
            (key, len(values), sum(value > 1 for value in non_null), *quantiles)
        )

    args = ["key"], "value", percentiles, {"above_one": F.col("value") > 1}
    assert_rows_equal(exact_percentiles(table, *args).drop("mean"), expected)
    assert_rows_equal(
        exact_percentiles(table, *args, many_groups=True).drop("mean"), expected
    )
    histogram_df = table.groupBy("key", "value", F.col("number") % 2).count()
    assert_rows_equal(histogram_percentiles(histogram_df, *args).drop("mean"), expected)


def test_full_sort_and_banded_percentiles_match_on_edge_values(spark):
    rng = random.Random(5)
    values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        0.0,
        -3.0,
        7.0,
        7.125,
        900.0,
    ]
    keys = [None, "", *map(str, range(300))]
    flags = [None, True, False]
    rows = [
        (rng.choice(keys), rng.choice(values), rng.choice(flags)) for _ in range(1000)
    ]
    edge_cases_df = spark.createDataFrame(
        rows + rows[:200], "key string, value double, flag boolean"
    )
    args = ["key"], "value", {"p95": 0.95}, {"flagged": F.col("flag")}
    banded_df, full_sort_df = (
        exact_percentiles(edge_cases_df, *args, many_groups=many_groups)
        for many_groups in (False, True)
    )
    assert full_sort_df.schema == banded_df.schema
    # Compare by repr because NaN does not equal itself.
    assert sorted(map(repr, collect_rows(full_sort_df))) == sorted(
        map(repr, collect_rows(banded_df))
    )
    assert_rows_equal(
        exact_percentiles(
            edge_cases_df.where("key = 'absent'"), *args, many_groups=True
        ),
        [],
    )


@pytest.mark.parametrize("width", [1, 37, 10_000])
@pytest.mark.parametrize(
    ("include_current", "descending"), [(True, False), (False, False), (True, True)]
)
def test_running_aggregates_match_window_functions_for_any_slice_width(
    table, width, include_current, descending
):
    odd_number = F.when(F.col("number") % 2 == 1, F.col("number"))
    aggregates = {
        "total": running_sum(odd_number),
        "high": running_max(F.col("value")),
        "low": running_min(F.col("value")),
    }
    slice_id = floor_divide(F.col("number"), width)
    if descending:
        aggregates = {
            name: aggregate.from_the_end() for name, aggregate in aggregates.items()
        }
    result_df = with_running_aggregates(
        table,
        ["key"],
        ["number"],
        slice_id,
        aggregates,
        include_current=include_current,
    )

    order = F.desc("number") if descending else "number"
    running_window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    expected_cols = (
        F.zeroifnull(F.sum(odd_number).over(running_window)),
        F.max("value").over(running_window),
        F.min("value").over(running_window),
    )
    assert_rows_equal(result_df, table.select("*", *expected_cols))


def test_time_slices_preserve_order_and_split_bursts(spark):
    skewed_seconds = F.when(
        F.col("id") % 3 == 0, 600_000 + F.col("id") / 500
    ).otherwise(F.col("id") * 40)
    events_df = spark.range(30_000).select(
        F.timestamp_seconds(skewed_seconds).alias("time")
    )
    slice_ids = [
        slice_id
        for (slice_id,) in collect_rows(
            events_df.orderBy("time").select(time_slice(events_df, "time", 200))
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 200 and len(set(slice_ids)) < 4100


def test_burst_threshold_is_independent_of_table_size(spark):
    events_df = spark.range(90_000).select(F.timestamp_seconds("id").alias("time"))
    slice_counts = [
        events_df.select(time_slice(events_df, "time", burst_rows)).distinct().count()
        for burst_rows in (300, 299)
    ]
    assert slice_counts == [300, 90_000]


def test_row_numbers_are_consecutive_across_partitions(spark, table, samples):
    with configured(spark, NO_COALESCE_SETTINGS):
        ranked_df = with_row_number(table, [*nulls_last("key"), F.desc("number")])
        shares_df = with_row_number(
            table.withColumn("one", F.lit(1.0)), ["number"], share_of="one"
        )
        assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1
    sorted_rows = sorted(samples, key=lambda row: (row[0] is None, row[0], -row[1]))
    assert collect_rows(ranked_df, "position", "number") == [
        (position, row[1]) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert collect_rows(shares_df, "cumulative_share") == [
        ((i + 1) / len(samples),) for i in range(len(samples))
    ]


def test_row_numbers_and_top_n_per_group(spark, table):
    expected_df = table.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy("number"))
    )
    with configured(spark, NO_COALESCE_SETTINGS):
        assert_rows_equal(
            with_group_row_number(table, ["key"], ["number"]), expected_df
        )
    assert_rows_equal(
        get_top_rows_per_group(table, ["key"], ["number"], 3),
        expected_df.where("position <= 3"),
    )


def test_session_continues_when_inactivity_equals_gap(spark):
    seconds = [0, 59, 119, 180, 181, 240, 301]
    events_df = spark.createDataFrame(
        [("k", second) for second in seconds], "key string, second bigint"
    )
    gap = timedelta(seconds=60)
    slots_df = aggregate_time_slots(
        events_df.withColumn("time", F.timestamp_seconds("second")),
        ["key"],
        "time",
        gap,
    )
    session_starts_df = (
        with_session_start(slots_df, ["key"], gap)
        .select(F.unix_seconds("session_start"))
        .distinct()
    )
    assert_rows_equal(session_starts_df, [(0,), (180,), (301,)])


@pytest.mark.parametrize("edges_per_task", [10, 1000])
def test_connected_components_handle_long_chains_and_hubs(spark, edges_per_task):
    chain = random.Random(3).sample(range(300), 300)
    expected_components = [chain, list(range(1000, 1200)), [2000, 2001]]
    edges = [
        *pairwise(chain),
        *((1100, spoke) for spoke in expected_components[1]),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(
            spark.createDataFrame(edges, "a int, b int"), edges_per_task
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected_components)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("tile_items", [2, 5, 1000])
@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_shared_group_counts_are_exact_for_any_tile_size(spark, tile_items, at_least):
    rng = random.Random(11)
    groups = [
        rng.sample(range(40), size)
        for size in [40, 25, 25, 12, 6, 6, *rng.choices([1, 2, 3], k=60)]
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    memberships = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    result_df = count_shared_groups(
        spark.createDataFrame(memberships, "group int, item int"), at_least, tile_items
    )
    assert_rows_equal(
        result_df,
        [(*pair, count) for pair, count in pair_counts.items() if count >= at_least],
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, table, samples):
    lookup_df = table.groupBy("key").count()
    assert choose_join_strategy(lookup_df) == "broadcast"
    with configured(spark, {BROADCAST_LIMIT_SETTING: "100"}):
        assert choose_join_strategy(lookup_df) == "merge"
        assert null_safe_join(table, prepare_lookup(lookup_df), ["key"]).count() == len(
            samples
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row_id
        for (row_id,) in collect_rows(
            apply_bloom_filter(spark.range(200_000), spark.range(5000), "id")
        )
    }
    assert candidate_ids >= set(range(5000)) and len(candidate_ids) < 5100
