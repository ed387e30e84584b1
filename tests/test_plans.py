"""Physical plan tests for predicate pushdown, column pruning, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from rigwatch.defaults import LAKE_SNAPSHOT_TIME, TODAY
from rigwatch.functions.times import is_on_days
from rigwatch.operators.codec import decode_events_of_type
from rigwatch.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    prepare_lookup,
    null_safe_join,
)
from rigwatch.plans.capacity.usage import (
    farm_peak_concurrency,
    compute_peak_concurrency,
)
from rigwatch.plans.lake.current_events import (
    merge_changes,
    upsert_events,
    write_current,
)
from rigwatch.plans.serving.live import rebuild_hashes
from rigwatch.plans.suites.flakiness import flaky_confidence_ranking
from rigwatch.plans.suites.outcomes import daily_suite_health
from rigwatch.plans.warehouse.staging import read_staged_builds
from rigwatch.schema import BUILD
from rigwatch.session import configured
from rigwatch.sources.catalog import Schema
from rigwatch.sources.dataset import fleet_events, landed_events, get_message_log
from rigwatch.workspace import make_unique_name
from tests.builders import at, build, make_df, run, write_data_folder
from tests.comparison import assert_rows_equal


@pytest.fixture
def final_plan(spark, capsys):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def explain(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.collect()
            df.explain()
        # Strip every initial plan section, since subqueries nest their own inside the final plan.
        return re.sub(
            r"(?m)^( *)\+- == Initial Plan ==\n(?:\1 .*\n)*",
            "",
            capsys.readouterr().out,
        )

    return explain


def get_pushed_filters(plan):
    return re.search(r"PushedFilters: \[(.*?)\]", plan)[1]


def get_scanned_columns(plan):
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])


def shuffles_by_band(plan):
    return bool(re.search(r"Exchange hashpartitioning\(.*_band", plan))


def test_daily_suite_health_scans_and_sorts_once_without_skew(
    spark, sample_dir, final_plan
):
    plan = final_plan(daily_suite_health(spark, sample_dir))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Sort ") == 1
        and not shuffles_by_band(plan)
    )


def test_daily_suite_health_splits_hot_key_into_bands_with_single_scan(
    spark, tmp_path, final_plan
):
    hot_key_runs = [
        run("10:00", suite=None, duration_seconds=float(seconds))
        for seconds in range(120_001)
    ]
    normal_runs = [
        run("10:00", passed=False, duration_seconds=seconds)
        for seconds in (10.0, 20.0, None)
    ]
    health_df = daily_suite_health(
        spark, write_data_folder(tmp_path, fleet_events=hot_key_runs + normal_runs)
    )
    plan = final_plan(health_df)
    day = at("10:00").date()
    assert plan.count("FileScan") == 1 and shuffles_by_band(plan)
    assert_rows_equal(
        health_df,
        [
            (day, None, "alpha", 120_001, 1.0, 0.0, 0.0, 114_000.0),
            (day, "Smoke", "alpha", 3, 0.0, 0.0, 0.0, 19.5),
        ],
    )


def test_partial_rebuilds_push_down_timestamp_filters(spark, sample_dir, final_plan):
    builds_df = read_staged_builds(spark, sample_dir)
    day_filter_plan = final_plan(
        builds_df.where(is_on_days("build_ts", {None, 0, 20520, 20521}))
    )
    assert get_pushed_filters(day_filter_plan).count("LessThan(timestamp,") == 2
    assert "GreaterThan(timestamp," in get_pushed_filters(
        final_plan(rebuild_hashes(builds_df, LAKE_SNAPSHOT_TIME))
    )


def test_upsert_shuffles_and_writes_only_changed_rows(spark, sample_dir, final_plan):
    target = Schema(spark, make_unique_name("merge"))
    landed_df = landed_events(spark, sample_dir)
    write_current(target, "current", fleet_events(spark, sample_dir))
    base_df = target.read("current_base")
    merged_df = upsert_events(target, "current", landed_df)
    changes_df = target.read("current_changes")
    assert set(target.read("current_base").inputFiles()) == set(base_df.inputFiles())
    assert (
        changes_df.count()
        == merged_df.where("action != 'kept'").count()
        < 0.1 * base_df.count()
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(merge_changes(base_df, changes_df, landed_df))
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_upsert_without_compaction_reads_base_table_once(spark, monkeypatch):
    existing = [
        *[build("10:00", event_id="same")] * 2,
        build(None, event_id="undated"),
        build("10:00", event_id="newer"),
    ]
    incoming = [
        *existing[:2],
        *(
            build("09:00", event_id=event_id)
            for event_id in ("undated", "newer", "", None)
        ),
    ]
    target = Schema(spark, make_unique_name("merge"))
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Schema.read
    write_current(
        target, "current", make_df(spark, [*existing, build("10:00", event_id=None)])
    )
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_with_row_counter(schema, table):
        return (
            original_read(schema, table).where(count_row_udf())
            if table == "current_base"
            else original_read(schema, table)
        )

    monkeypatch.setattr(Schema, "read", read_with_row_counter)
    merged_df = upsert_events(target, "current", make_df(spark, incoming))
    assert_rows_equal(
        merged_df.select("event_id", "timestamp", "action"),
        [
            ("same", at("10:00"), "kept"),
            ("undated", at("09:00"), "updated"),
            ("newer", at("10:00"), "kept"),
            ("", at("09:00"), "inserted"),
        ],
    )
    assert rows_read.value == 3


def test_peak_concurrency_shuffles_start_and_end_events_once(
    spark, sample_dir, final_plan
):
    plan = final_plan(farm_peak_concurrency(spark, sample_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2


@pytest.mark.parametrize(("copies", "merged"), [(30_000, False), (300_000, True)])
def test_only_bursts_exceeding_slice_limit_are_preaggregated_by_timestamp(
    spark, final_plan, copies, merged
):
    short_builds_df = make_df(
        spark,
        [build(f"{TODAY} 10:0{minute}", duration_seconds=60.0) for minute in (1, 2)],
    )
    overlapping_build_df = make_df(
        spark, [build(f"{TODAY} 11:00", duration_seconds=7200.0)]
    )
    burst_df = short_builds_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))
    ).drop("copy")
    peaks_df = compute_peak_concurrency(
        burst_df.union(overlapping_build_df), TODAY, TODAY
    )
    assert final_plan(peaks_df).count("Exchange") == 2 + merged
    assert_rows_equal(
        peaks_df, [("alpha", "A1", TODAY, copies + 1, at(f"{TODAY} 10:00"))]
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, final_plan):
    builds_df = decode_events_of_type(
        get_message_log(sample_dir).read(spark), BUILD, ["branch", "success"]
    )
    plan = final_plan(builds_df.where("success AND branch = 'trunk'"))
    assert plan.count("from_json(ArrayType") == 1
    assert get_scanned_columns(plan) == ["topic", "msg_value"]


def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, sample_dir, final_plan
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        final_plan(flaky_confidence_ranking(spark, sample_dir)),
    )


def test_skew_join_splits_hot_key_when_lookup_exceeds_broadcast_limit(
    spark, final_plan
):
    skewed_df = spark.range(0, 200_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id") % 999)
    )
    low_threshold_settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, low_threshold_settings):
        plan = final_plan(
            null_safe_join(
                skewed_df, prepare_lookup(skewed_df.groupBy("key").count()), ["key"]
            ).agg(F.sum("id"))
        )
    assert "skew=true" in plan
