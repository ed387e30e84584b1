"""Command-line interface for the ongoing ingest and refresh jobs, and for ad hoc jobs on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rigwatch.defaults import WEEK_DAYS
from rigwatch.functions.times import utc_now
from rigwatch.plans.lake.archive import archive_events
from rigwatch.plans.lake.compaction import TARGET_FILE_BYTES, compact
from rigwatch.plans.messages.replay import publish_events
from rigwatch.plans.serving.dashboard import build_dashboard_panels
from rigwatch.plans.serving.live import (
    get_live_health,
    look_up_devices,
    create_device_request,
)
from rigwatch.plans.warehouse.names import (
    BUILD_MART,
    MART_SCHEMA,
    RAW_SCHEMA,
    TEST_MART,
)
from rigwatch.plans.warehouse.refresh import refresh_warehouse
from rigwatch.plans.warehouse.relational import load_database, publish_marts
from rigwatch.registry import Job, get_all_jobs
from rigwatch.session import build_session
from rigwatch.sources.catalog import Schema
from rigwatch.sources.database import URL_SETTING, Database
from rigwatch.sources.lake import Lake, LakeFolder, LakeLoads, LakeTable
from rigwatch.sources.live_store import HashStore, send_hashes
from rigwatch.sources.messages import Broker, KafkaTopics, MessageFolder
from rigwatch.streaming.freshness import build_freshness_report, log_freshness_alerts
from rigwatch.streaming.ingest import IngestSettings, get_receipt_log, run_ingest
from rigwatch.streaming.runtime import AVAILABLE_NOW


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("rigwatch").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` job parameters. Timestamps are ISO-8601, UTC by default; durations are in seconds."""
    parsers_by_type = {
        str: str,
        str | None: str,
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: _instant,
        timedelta: _seconds,
        timedelta | None: _seconds,
    }
    parsers_by_name = {
        name: parsers_by_type[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in parsers_by_type
    }
    values = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in parsers_by_name:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it has: {', '.join(parsers_by_name) or 'none'}"
            )
        try:
            values[name] = parsers_by_name[name](text)
        except ValueError as error:
            raise SystemExit(f"cannot read {name}: {error}") from error
    return values


def _list(_: argparse.Namespace) -> None:
    """List the jobs that run on a data folder."""
    for name, job in get_all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a data folder."""
    job = get_all_jobs().get(options.job)
    if job is None:
        raise SystemExit(
            f"there is no job {options.job}; the list command shows them all"
        )
    parameters = parse_job_parameters(job, options.set)
    _write_or_show(
        job(build_session(options.job), options.data_dir, **parameters), options.output
    )


def _ingest(options: argparse.Namespace) -> None:
    """Stream messages into the lake and the live store."""
    spark = build_session("rigwatch-ingest")
    mirror = None
    if options.redis:
        import redis

        mirror = partial(
            send_hashes, connect=partial(redis.Redis.from_url, options.redis)
        )
    store = HashStore(spark, options.live_store, mirror=mirror)
    settings = IngestSettings(
        _create_broker(options),
        _lake(spark, options),
        store,
        options.checkpoints,
        max_clock_lead=options.max_clock_lead,
        receipts=options.receipts and get_receipt_log(spark, options.receipts),
    )
    run_ingest(
        spark,
        (
            replace(settings, lake_trigger=AVAILABLE_NOW, live_trigger=AVAILABLE_NOW)
            if options.once
            else settings
        ),
    )


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the raw table, the staging views and the marts from the lake."""
    spark = build_session("rigwatch-refresh")
    raw_schema, target_schema = (
        Schema(spark, name, options.root) for name in (RAW_SCHEMA, options.schema)
    )
    result = refresh_warehouse(
        _lake(spark, options),
        raw_schema,
        target_schema,
        options.today,
        copy_lake=not options.in_place,
    )
    if result.violations and options.strict:
        raise SystemExit("the marts have nulls in required columns")


def _dashboard(options: argparse.Namespace) -> None:
    """Compute the dashboard's panels from the live store and the marts."""
    spark = build_session("rigwatch-dashboard")
    marts = Schema(spark, options.schema)
    live_health_df = get_live_health(
        HashStore(spark, options.live_store).read(), utc_now()
    )
    for name, panel_df in build_dashboard_panels(
        live_health_df, marts.read(BUILD_MART), marts.read(TEST_MART), options.today
    ).items():
        print(name)
        _write_or_show(panel_df, options.output and f"{options.output}/{name}")


def _lookup(options: argparse.Namespace) -> None:
    """Look up one device's live health."""
    spark = build_session("rigwatch-lookup")
    request_df = create_device_request(spark, options.platform, options.hardware)
    _write_or_show(
        look_up_devices(
            HashStore(spark, options.live_store).read(), request_df, utc_now()
        ),
        options.output,
    )


def _freshness(options: argparse.Namespace) -> None:
    """Report how fresh the live view is, and exit with an error if it is slow or stale."""
    spark = build_session("rigwatch-freshness")
    receipts_df = get_receipt_log(spark, options.receipts).read()
    report_df = log_freshness_alerts(
        build_freshness_report(
            _create_broker(options).read(spark), receipts_df, utc_now()
        )
    )
    _write_or_show(report_df, options.output)
    if not report_df.dropna(subset="alert").isEmpty():
        raise SystemExit("the live view is slow or stale")


def _publish(options: argparse.Namespace) -> None:
    """Replay the lake's events as messages."""
    spark = build_session("rigwatch-publish")
    publish_events(_lake(spark, options).read(spark), _create_broker(options))


def _export(options: argparse.Namespace) -> None:
    """Overwrite the raw table in a JDBC database with the lake's events."""
    spark = build_session("rigwatch-export")
    load_database(_lake(spark, options).read(spark), _get_database(spark))


def _export_marts(options: argparse.Namespace) -> None:
    """Overwrite the marts in a JDBC database with the catalog's marts."""
    spark = build_session("rigwatch-export-marts")
    marts = Schema(spark, options.schema)
    publish_marts(
        marts.read(BUILD_MART),
        marts.read(TEST_MART),
        _get_database(spark),
        options.schema,
    )


def _compact(options: argparse.Namespace) -> None:
    """Write a compacted copy of the lake with few files per date."""
    spark = build_session("rigwatch-compact")
    compact(_lake(spark, options).read(spark), options.target, options.file_bytes)


def _archive(options: argparse.Namespace) -> None:
    """Move the lake's old events to an archive."""
    spark = build_session("rigwatch-archive")
    lake = LakeLoads(*_resolve_table(spark, options.lake))
    archive = LakeLoads(*_resolve_table(spark, options.archive, options.root))
    archive_events(lake, archive, utc_now().date(), options.days)


def _superseded(options: argparse.Namespace) -> None:
    """List the folders that a table no longer references, for cleanup by a retention job."""
    schema, table = _resolve_table(
        build_session("rigwatch-superseded"), options.table, options.root
    )
    for folder in schema.superseded(table, options.keep):
        print(folder)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _create_broker(options: argparse.Namespace) -> Broker:
    return (
        KafkaTopics(options.kafka) if options.kafka else MessageFolder(options.messages)
    )


def _get_database(spark: SparkSession) -> Database:
    if (database := Database.from_session(spark)) is None:
        raise SystemExit(f"set {URL_SETTING} to the database's JDBC URL")
    return database


def _resolve_table(
    spark: SparkSession, name: str, root: str | None = None
) -> tuple[Schema, str]:
    schema, _, table = name.rpartition(".")
    return Schema(spark, schema or RAW_SCHEMA, root), table


def _lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    if options.lake_loads:
        return LakeLoads(*_resolve_table(spark, options.lake_loads))
    return (
        LakeTable(options.lake_table, options.lake_format)
        if options.lake_table
        else LakeFolder(options.lake)
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    broker_args, lake_args, mart_args, store_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    exclusive_group = broker_args.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    exclusive_group.add_argument(
        "--messages", metavar="PATH", help="a message log kept as Parquet"
    )
    exclusive_group = lake_args.add_mutually_exclusive_group(required=True)
    exclusive_group.add_argument(
        "--lake", metavar="PATH", help="the lake as a Parquet folder"
    )
    exclusive_group.add_argument(
        "--lake-table", metavar="NAME", help="the lake as a catalog table"
    )
    exclusive_group.add_argument(
        "--lake-loads",
        metavar="NAME",
        help="the lake as a table of loads, which can be archived",
    )
    lake_args.add_argument(
        "--lake-format", default="parquet", help="that table's format, such as iceberg"
    )
    mart_args.add_argument(
        "--schema",
        default=MART_SCHEMA,
        help="the schema of the staging views and marts",
    )
    mart_args.add_argument(
        "--today",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="by default the UTC date",
    )
    store_args.add_argument(
        "--live-store",
        metavar="PATH",
        required=True,
        help="the folder of the live store",
    )
    output_args.add_argument(
        "--output",
        metavar="PATH",
        help="write Parquet to this new folder instead of a preview",
    )

    parser = argparse.ArgumentParser(
        prog="rigwatch", description="Build and test telemetry analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    ingest_parser = add_command("ingest", _ingest, broker_args, lake_args, store_args)
    ingest_parser.add_argument(
        "--checkpoints",
        metavar="PATH",
        required=True,
        help="where the job saves its progress",
    )
    ingest_parser.add_argument(
        "--redis",
        metavar="URL",
        help="also send every changed hash to this Redis server",
    )
    ingest_parser.add_argument(
        "--max-clock-lead",
        type=_seconds,
        metavar="SECONDS",
        help="builds dated further ahead close no minute",
    )
    ingest_parser.add_argument(
        "--receipts",
        metavar="PATH",
        help="record here when each build was taken up and shown",
    )
    ingest_parser.add_argument(
        "--once",
        action="store_true",
        help="stop when the messages that have arrived are done",
    )
    refresh_parser = add_command("refresh", _refresh, lake_args, mart_args)
    refresh_parser.add_argument(
        "--root", metavar="PATH", help="the folder for the tables' files"
    )
    refresh_parser.add_argument(
        "--in-place",
        action="store_true",
        help="read the lake where it lies instead of copying it",
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with an error if a check finds violations",
    )
    add_command("dashboard", _dashboard, store_args, mart_args, output_args)
    add_command("publish", _publish, lake_args, broker_args)
    add_command("export", _export, lake_args)
    add_command("export-marts", _export_marts, mart_args)
    lookup_parser = add_command("lookup", _lookup, store_args, output_args)
    lookup_parser.add_argument("platform")
    lookup_parser.add_argument("hardware")
    freshness_parser = add_command("freshness", _freshness, broker_args, output_args)
    freshness_parser.add_argument(
        "--receipts",
        metavar="PATH",
        required=True,
        help="the receipts that ingest writes",
    )
    compact_parser = add_command("compact", _compact, lake_args)
    compact_parser.add_argument("target", help="the new lake folder")
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size at which a date is split",
    )
    archive_parser = add_command("archive", _archive)
    archive_parser.add_argument("lake", help="the name given to --lake-loads")
    archive_parser.add_argument(
        "archive", help="the archive's table, created if missing"
    )
    archive_parser.add_argument(
        "--root", metavar="PATH", help="the folder for the archive's files"
    )
    archive_parser.add_argument(
        "--days",
        type=int,
        default=WEEK_DAYS,
        help="how many past dates stay in the lake",
    )
    superseded_parser = add_command("superseded", _superseded)
    superseded_parser.add_argument("table")
    superseded_parser.add_argument(
        "--root", metavar="PATH", help="the folder for the table's files"
    )
    superseded_parser.add_argument(
        "--keep", type=int, default=2, help="leave out this many of the newest writes"
    )
    return parser
