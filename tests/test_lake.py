"""Tests for date-partitioned lakes, archiving, and retention of old table versions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rigwatch.plans.lake.archive import archive_events, read_event_history
from rigwatch.plans.lake.compaction import compact_lake_by_date
from rigwatch.plans.warehouse.raw import sync_raw
from rigwatch.registry import get_all_jobs, get_reference_sql
from rigwatch.schema import EVENT_COLUMNS, EVENT_SCHEMA
from rigwatch.session import configured
from rigwatch.sources.catalog import COPIES_SETTING, ROOT_SETTING, Schema
from rigwatch.sources.lake import LakeFolder, LakeLoads
from rigwatch.workspace import make_unique_name
from tests.builders import make_arrow_table, build, make_df, write_data_folder
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.hostile import generate_adversarial_tables

TODAY = date(2026, 3, 17)
EVENTS = [
    build(ts)
    for ts in (
        "1970-01-01 00:00",
        *["2026-03-09 23:59"] * 2,
        "2026-03-10 00:00",
        "12:00",
        None,
    )
]


@pytest.fixture
def stores(spark, tmp_path):
    schema = Schema(spark, make_unique_name("stores"), str(tmp_path / "the stores"))
    return LakeLoads(schema, "lake"), LakeLoads(schema, "archive")


@pytest.fixture(scope="module")
def flat_and_compacted(spark, tmp_path_factory):
    """Return two data directories with the same rows: one with an unpartitioned lake, one compacted by date."""
    flat_dir = write_data_folder(
        tmp_path_factory.mktemp("flat"),
        **{**generate_adversarial_tables(seed=3), "landed_events": []}
    )
    compacted_dir = tmp_path_factory.mktemp("compacted")
    compact_lake_by_date(
        spark, flat_dir, target=str(compacted_dir / "fleet_events.parquet")
    )
    for table_path in Path(flat_dir).iterdir():
        if not (compacted_dir / table_path.name).exists():
            (compacted_dir / table_path.name).symlink_to(table_path)
    return flat_dir, str(compacted_dir)


@pytest.mark.parametrize(
    "name",
    [
        "compact_lake_by_date",
        "load_raw_table",
        "merge_landed_events",
        "reconcile_messages_with_lake",
        "refresh_build_mart_incremental",
        "stage_build_events",
        "sync_raw_incremental",
    ],
)
def test_compaction_preserves_job_results(spark, flat_and_compacted, name):
    flat_dir, compacted_dir = flat_and_compacted
    assert_matches_sql(
        get_all_jobs()[name](spark, compacted_dir),
        get_reference_sql(get_all_jobs()[name]),
        flat_dir,
    )


def test_append_partitions_new_lake_by_date_and_preserves_unpartitioned_layout(
    spark, tmp_path
):
    (tmp_path / "flat").mkdir()
    pq.write_table(
        make_arrow_table(EVENTS, EVENT_SCHEMA), tmp_path / "flat" / "old.parquet"
    )
    for name, expected_events, expected_partitions in [
        ("new", EVENTS, 5),
        ("flat", EVENTS * 2, 0),
    ]:
        lake = LakeFolder(str(tmp_path / name))
        lake.append(make_df(spark, EVENTS))
        assert_rows_equal(lake.read(spark), make_df(spark, expected_events))
        assert len(list((tmp_path / name).glob("event_date=*"))) == expected_partitions


@pytest.mark.parametrize("failing_step", ["attach_table", "drop_partitions"])
def test_archive_recovers_from_partial_failure_without_data_loss_or_duplicates(
    spark, stores, monkeypatch, failing_step
):
    def inject_failure(*_):
        raise OSError("made to fail")

    lake, archive = stores
    lake.append(make_df(spark, EVENTS))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Schema, failing_step, inject_failure)
        archive_events(lake, archive, TODAY)
    assert_rows_equal(lake.read(spark), make_df(spark, EVENTS))
    assert read_event_history(lake, archive).count() == len(EVENTS)

    lake.append(make_df(spark, EVENTS), load="late: 10/03")
    archive_events(lake, archive, TODAY)
    assert_rows_equal(archive.read(spark), make_df(spark, EVENTS[:3] * 2))
    assert_rows_equal(lake.read(spark), make_df(spark, EVENTS[3:] * 2))
    assert_rows_equal(
        read_event_history(lake, archive).select(*EVENT_COLUMNS),
        make_df(spark, EVENTS * 2),
    )
    dropped_partitions = {
        path.split("/")[-2] for path in lake.schema.superseded(lake.table, keep=0)
    }
    assert dropped_partitions == {"event_date=1970-01-01", "event_date=2026-03-09"}


def test_streaming_sync_appends_each_batch_exactly_once(spark, stores, tmp_path):
    source, (lake, _) = LakeFolder(str(tmp_path / "source")), stores
    source.append(make_df(spark, EVENTS))
    sync_raw(spark, source, lake, str(tmp_path / "checkpoint"))
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    source.append(make_df(spark, EVENTS))
    sync_raw(spark, source, lake, str(tmp_path / "checkpoint"))
    assert_rows_equal(lake.read(spark), source.read(spark))
    assert not any(
        load_id.startswith("None")
        for (load_id,) in collect_rows(lake.read_dated(spark), "load_id")
    )


def test_tables_use_configured_root_and_old_versions_are_listed_but_not_deleted(
    spark, tmp_path
):
    schema_name = make_unique_name("lasting")
    root = tmp_path / "the root"
    with configured(spark, {ROOT_SETTING: str(root)}):
        versions = [
            Schema(spark, schema_name).replace_table("mart", spark.range(size + 1))
            for size in range(5)
        ]
        Schema(spark, schema_name).replace_table("mart_history", spark.range(1))
        superseded_paths = {
            keep: Schema(spark, schema_name).superseded("mart", keep) for keep in (0, 2)
        }
    assert [spark.read.parquet(path).count() for path in superseded_paths[2]] == [
        1,
        2,
        3,
    ]
    assert (
        len(superseded_paths[0]),
        len(list((root / schema_name).iterdir())),
        versions[0].count(),
    ) == (4, 6, 1)


def test_retention_limit_applies_only_to_versions_written_by_current_process(
    spark, tmp_path
):
    schema = Schema(spark, make_unique_name("retained"), str(tmp_path))
    external_path = tmp_path / schema.name / make_unique_name("mart")
    spark.range(9).write.parquet(str(external_path))
    schema.attach_table("mart", str(external_path), spark.range(1).schema)
    with configured(spark, {COPIES_SETTING: "2"}):
        for size in range(1, 6):
            schema.replace_table("mart", spark.range(size))
    assert sorted(
        pq.read_table(path).num_rows for path in external_path.parent.iterdir()
    ) == [4, 5, 9]
