"""Tests for warehouse job output, atomicity on failure and idempotency on rerun."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rigwatch.plans.lake.compaction import compact, summarise_date_partitions
from rigwatch.plans.lake.current_events import upsert_events, write_current
from rigwatch.plans.lake.quality import check_events
from rigwatch.plans.warehouse.incremental import compute_flakiness_history
from rigwatch.plans.warehouse.raw import sync_raw
from rigwatch.schema import DEVICE_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA
from rigwatch.session import configured
from rigwatch.sources.catalog import PartitionSpec, Schema
from rigwatch.sources.database import CONNECTIONS_SETTING, URL_SETTING, Database
from rigwatch.sources.dataset import fleet_events, landed_events
from rigwatch.sources.lake import LakeFolder, LakeTable
from rigwatch.workspace import make_unique_name
from tests.builders import make_arrow_table, build, make_df, run, make_runs_df, utc
from tests.comparison import assert_rows_equal, collect_rows

TODAY = date(2026, 3, 17)


@pytest.fixture
def schema(spark, tmp_path):
    return Schema(
        spark, make_unique_name("schema"), str(tmp_path / "the team's tables")
    )


def with_injected_failure(df):
    """Add a filter that raises an error when a row with a non-null event_id is evaluated."""
    return df.where(F.assert_true(F.isnull("event_id"), "made to fail").isNull())


def test_replace_table_allows_schema_and_partitioning_changes(spark, schema):
    schema.replace_table("sample", spark.range(3))
    with pytest.raises(ValueError, match="by partition"):
        schema.replace_partitions("sample", spark.range(1))
    evolved_df = spark.range(2).withColumn("label", F.lit("x"))
    assert_rows_equal(
        schema.replace_table("sample", evolved_df, PartitionSpec("id")), evolved_df
    )
    assert_rows_equal(
        schema.replace_table("sample", evolved_df.select("label", "id")),
        evolved_df.select("label", "id"),
    )


def test_replace_table_does_not_overwrite_managed_table(spark, schema):
    schema.create()
    spark.range(3).write.saveAsTable(schema.qualified("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        schema.replace_table("theirs", spark.range(1))
    assert schema.read("theirs").count() == 3


def test_concurrent_replace_table_calls_read_their_own_writes(spark, schema):
    with ThreadPoolExecutor(6) as pool:
        result_dfs = list(
            pool.map(
                lambda row_count: schema.replace_table(
                    "shared", spark.range(row_count)
                ),
                range(6),
            )
        )
    assert [df.count() for df in result_dfs] == list(range(6))


def test_upsert_is_atomic_and_idempotent(spark, schema, hostile_dir):
    original_rows = collect_rows(
        write_current(schema, "current", fleet_events(spark, hostile_dir))
    )
    landed_df = landed_events(spark, hostile_dir)
    with pytest.raises(Exception, match="made to fail"):
        upsert_events(schema, "current", with_injected_failure(landed_df))
    assert_rows_equal(schema.read("current"), original_rows)

    upserted_df = upsert_events(schema, "current", landed_df)
    for compaction_threshold, expect_compacted in [(1.0, False), (0.0, True)]:
        rerun_df = upsert_events(schema, "current", landed_df, compaction_threshold)
        assert_rows_equal(
            rerun_df.select(*EVENT_COLUMNS), upserted_df.select(*EVENT_COLUMNS)
        )
        assert (
            set(collect_rows(rerun_df, "action")),
            schema.read("current_changes").isEmpty(),
        ) == ({("kept",)}, expect_compacted)


def test_replacing_one_history_partition_preserves_other_partitions(spark, schema):
    first_date = date(2026, 3, 1)
    second_date = date(2026, 3, 2)
    runs = [run("2026-03-01 10:00")]
    initial_df = compute_flakiness_history(
        make_runs_df(spark, runs), first_date, second_date
    )
    original_files = schema.replace_table(
        "history", initial_df, PartitionSpec("as_of")
    ).inputFiles()
    history_df = schema.replace_partitions(
        "history",
        compute_flakiness_history(
            make_runs_df(spark, runs * 3), second_date, second_date
        ),
    )
    assert_rows_equal(
        history_df.select("as_of", "total_runs_7d"), [(first_date, 1), (second_date, 3)]
    )
    assert [
        os.path.exists(unquote(urlparse(path).path)) for path in original_files
    ] == [True, True]


def test_interrupted_sync_does_not_duplicate_rows(spark, schema, tmp_path):
    schema.create()
    lake = LakeFolder(str(tmp_path / "lake"))
    table = LakeTable(schema.qualified("raw"), location=str(tmp_path / "raw"))
    lake.append(make_df(spark, [build("12:00:00")]))
    sync_raw(spark, lake, table, str(tmp_path / "checkpoint"))

    # Simulate a crash: an uncommitted data file and a batch missing from the checkpoint's commit log.
    data_file = next(Path(table.location).glob("*.parquet"))
    data_file.with_name("uncommitted.parquet").write_bytes(data_file.read_bytes())
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert table.read(spark).count() == 1

    lake.append(make_df(spark, [build("12:01:00")]))
    sync_raw(spark, lake, table, str(tmp_path / "checkpoint"))
    assert_rows_equal(table.read(spark), lake.read(spark))


def test_sync_loads_backlog_files_regardless_of_age(spark, schema, tmp_path):
    schema.create()
    lake_dir = tmp_path / "lake"
    table = LakeTable(schema.qualified("raw"), location=str(tmp_path / "raw"))
    lake_dir.mkdir()
    for name, mtime in [
        ("recent", time.time()),
        ("newer", time.time() + 1),
        ("backlog", 86_400),
    ]:
        pq.write_table(
            make_arrow_table([build("12:00:00", event_id=name)], EVENT_SCHEMA),
            lake_dir / name,
        )
        os.utime(lake_dir / name, (mtime, mtime))
        sync_raw(spark, LakeFolder(str(lake_dir)), table, str(tmp_path / "checkpoint"))
    assert_rows_equal(
        table.read(spark).select("event_id"), [("recent",), ("newer",), ("backlog",)]
    )


def test_compaction_preserves_rows_and_splits_large_date_partition(
    spark, sample_dir, tmp_path
):
    duplicates_df = make_df(
        spark, [build("12:00:00", event_id=str(i % 20_000)) for i in range(40_000)]
    )
    events_df = fleet_events(spark, sample_dir).unionByName(
        duplicates_df.repartition(8)
    )
    compacted_df = compact(events_df, str(tmp_path / "compacted"), file_bytes=100_000)
    assert_rows_equal(compacted_df.drop("event_date"), events_df)
    assert (
        dict(
            collect_rows(
                summarise_date_partitions(compacted_df), "event_date", "file_count"
            )
        )[date(2026, 3, 18)]
        > 1
    )
    with pytest.raises(AnalysisException, match="already exists"):
        compact(events_df, str(tmp_path / "compacted"))


def test_failed_jdbc_load_preserves_existing_rows_and_drops_staging_table(spark):
    with configured(
        spark,
        {URL_SETTING: "jdbc:derby:memory:swap;create=true", CONNECTIONS_SETTING: "2"},
    ):
        database = Database.from_session(spark)
    assert database.max_connections == 2
    database.replace_table(
        "marts", "rates", spark.range(3).select(F.col("id").cast("double"))
    )

    # The database rejects the NaN in the last row, after other rows have been inserted.
    nan_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id")).otherwise(float("nan")).alias("id")
    )
    for invalid_df in nan_df, spark.range(5).toDF("other_column"):
        with pytest.raises(Exception, match="java.sql"):
            database.replace_table("marts", "rates", invalid_df)
        assert_rows_equal(
            database.read_table("marts", "rates"), [(0.0,), (1.0,), (2.0,)]
        )
        assert database.tables("marts") == {"rates"}


def test_quality_report_includes_overall_status_and_failed_checks(spark):
    devices_df = make_df(
        spark, [{"platform": "alpha", "hardware": "A1"}], DEVICE_SCHEMA
    )
    valid_events = [
        build("10:00:00", event_id="b1"),
        run("10:05:00", event_id="r1", build_event_id="b1"),
    ]
    assert check_events(
        make_df(spark, valid_events), devices_df, utc("12:00:00")
    ).passed
    report = check_events(
        make_df(spark, [*valid_events, run("10:05:00", event_id="r1")]),
        devices_df,
        utc("12:00:00"),
    )
    assert (report.passed, sorted(report.failed)) == (
        False,
        ["build_unknown", "id_repeated"],
    )
