"""Test the CLI end to end, from message ingestion to the dashboard."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from rigwatch import cli
from rigwatch.plans.serving.live import serve_live_build_health, serve_live_lookup
from rigwatch.registry import get_all_jobs
from rigwatch.session import configured
from rigwatch.sources.database import URL_SETTING, Database
from rigwatch.sources.lake import LakeFolder
from rigwatch.workspace import make_unique_name
from tests.builders import (
    MessageFolderWriter,
    build,
    make_df,
    message,
    run,
    make_stored_hash,
    write_data_folder,
)
from tests.comparison import collect_rows


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_documentation_lists_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| \[`(\w+)`", jobs_doc, flags=re.MULTILINE)) == list(
        get_all_jobs()
    )


def test_job_parameters_are_parsed_by_type():
    params = cli.parse_job_parameters(
        serve_live_build_health, ["now=2026-03-18T10:00", "lifetime=60"]
    )
    assert (params["now"].isoformat(), params["lifetime"]) == (
        "2026-03-18T10:00:00+00:00",
        timedelta(minutes=1),
    )
    with pytest.raises(SystemExit, match="it has: now, lifetime"):
        cli.parse_job_parameters(serve_live_build_health, ["limit=3"])
    with pytest.raises(SystemExit, match="cannot read now"):
        cli.parse_job_parameters(serve_live_build_health, ["now=soon"])


def test_end_to_end_pipeline_from_broker_to_dashboard_and_database(spark, tmp_path):
    def run_command(name, *flags, **path_options):
        cli.main(
            [
                name,
                *flags,
                *(
                    f"--{flag.replace('_', '-')}={tmp_path / subdir}"
                    for flag, subdir in path_options.items()
                ),
            ]
        )

    events = [
        build("12:00:00"),
        build("12:00:30", success=False),
        run("12:05:00", suite=None, flaky=True),
    ]
    LakeFolder(str(tmp_path / "archive")).append(make_df(spark, events))
    schema = make_unique_name("marts")
    mart_flags = f"--schema={schema}", "--today=2026-03-18"

    run_command("publish", lake="archive", messages="log")
    run_command(
        "ingest",
        "--once",
        messages="log",
        lake="lake",
        live_store="live",
        checkpoints="at",
        receipts="receipts",
    )
    run_command("freshness", messages="log", receipts="receipts")
    run_command("lookup", "alpha", "A1", live_store="live", output="device")
    run_command("compact", str(tmp_path / "compacted"), lake="lake")
    run_command("refresh", *mart_flags, lake="compacted", root="tables")
    run_command("dashboard", *mart_flags, live_store="live", output="panels")
    with configured(spark, {URL_SETTING: "jdbc:derby:memory:export;create=true"}):
        run_command("export", lake="lake")
        run_command("export-marts", *mart_flags)
        assert Database.from_session(spark).count_rows("raw", "fleet_events") == len(
            events
        )
        assert Database.from_session(spark).tables(schema) == {
            "fct_build_health",
            "fct_test_health",
        }
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "device")), "status", "build_count"
    ) == [(200, 2)]

    for panel, label in {
        "stat_cards": "50.0%",
        "live_table": "50.0%",
        "flaky_leaderboard": "100.0%",
    }.items():
        assert collect_rows(
            spark.read.parquet(str(tmp_path / "panels" / panel)), "rate_label"
        ) == [(label,)]
    with pytest.raises(SystemExit, match="nulls in required columns"):
        run_command("refresh", "--strict", *mart_flags, lake="lake", root="tables")


def test_streaming_ingest_and_archive_with_load_based_lake(spark, tmp_path, capsys):
    writer = MessageFolderWriter(tmp_path / "log")
    schema = make_unique_name("stores")
    writer.deliver([message(build("2020-01-01 00:00")), message(build(None))])
    path_flags = (
        f"--messages={tmp_path / 'log'}",
        f"--live-store={tmp_path / 'live'}",
        f"--checkpoints={tmp_path / 'at'}",
    )
    cli.main(["ingest", "--once", f"--lake-loads={schema}.lake", *path_flags])
    cli.main(["archive", f"{schema}.lake", f"{schema}.archive"])
    assert [
        spark.table(f"{schema}.{name}").count() for name in ("lake", "archive")
    ] == [1, 1]
    cli.main(["superseded", f"{schema}.lake", "--keep=0"])
    assert [line.split("/")[-2] for line in capsys.readouterr().out.splitlines()] == [
        "event_date=2020-01-01"
    ]


def test_lookup_returns_one_row_for_duplicated_or_explicitly_requested_device(
    spark, tmp_path
):
    hashes = [
        make_stored_hash("live:build_health:alpha:Proto", "09:30", build_count="4")
    ]
    device_types = [{"platform": "alpha", "hardware": "A1"}] * 2
    data_dir = write_data_folder(
        tmp_path, live_hashes=hashes, device_types=device_types
    )
    requests = [
        {},
        {"platform": "alpha", "hardware": "Proto"},
        {"platform": "alpha", "hardware": "proto"},
    ]
    responses = [
        collect_rows(
            serve_live_lookup(spark, data_dir, **device), "status", "build_count"
        )
        for device in requests
    ]
    assert responses == [[(404, None)], [(200, 4)], [(404, None)]]
    with pytest.raises(ValueError, match="both platform and hardware"):
        serve_live_lookup(spark, data_dir, platform="alpha")
