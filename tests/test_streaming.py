"""Tests for streaming jobs across multiple micro-batches, restarts and crashes."""

from datetime import timedelta
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from rigwatch.functions.times import utc_now
from rigwatch.plans.messages.replay import publish_events
from rigwatch.registry import get_all_jobs, get_reference_sql
from rigwatch.schema import ARRIVAL_ORDER, DEVICE_KEY, MESSAGE_SCHEMA
from rigwatch.session import configured
from rigwatch.sources.lake import LakeFolder
from rigwatch.sources.live_store import DeviceStore
from rigwatch.sources.messages import MessageFolder
from rigwatch.streaming.branch_sessions import BranchSessions
from rigwatch.streaming.build_runs import BuildRuns
from rigwatch.streaming.dedupe import DeduplicatedEvents
from rigwatch.streaming.freshness import build_freshness_report, stream_live_freshness
from rigwatch.streaming.ingest import (
    IngestSettings,
    get_receipt_log,
    run_ingest,
    start_lake_stream,
    stream_raw_lake,
    stream_raw_table,
)
from rigwatch.streaming.key_lives import KeyLifetimes
from rigwatch.streaming.quarantine import Quarantine
from rigwatch.streaming.runtime import AVAILABLE_NOW, await_queries
from rigwatch.streaming.streaks import FailureStreaks
from rigwatch.streaming.untested import UntestedBuilds, stream_untested_builds
from rigwatch.streaming.windows import (
    WindowTable,
    aggregate_minute_build_health,
    extract_builds,
)
from rigwatch.workspace import make_unique_name
from tests.builders import (
    MessageFolderWriter,
    make_arrow_table,
    at,
    build,
    make_df,
    message,
    run,
    utc,
    write_data_folder,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.hostile import generate_adversarial_tables, generate_on_time_messages

# These jobs never drop late events, so their results do not depend on micro-batch boundaries.
LATENESS_INSENSITIVE_JOBS = [
    "quarantine_bad_messages",
    "stream_dedupe_events",
    "stream_failure_streak_alerts",
    "stream_live_key_expiry",
    "stream_raw_lake",
    "stream_raw_table",
]
WATERMARKED_JOBS = [
    "stream_branch_sessions",
    "stream_build_test_join",
    "stream_dashboard_summary",
    "stream_ingest_fanout",
    "stream_live_store_upsert",
    "stream_minute_build_health",
    "stream_sliding_flake_rate",
    "stream_untested_builds",
]

CLOCK_LEAD = timedelta(minutes=5)


@pytest.fixture
def inbox(tmp_path):
    return MessageFolderWriter(tmp_path / "inbox")


@pytest.fixture
def feed(spark, inbox):
    """Provide a function that sends messages to a stream, processes them and returns the last query progress."""

    def process_messages(stream, *messages):
        inbox.deliver(messages)
        query = stream.start(inbox.source.stream(spark), every=AVAILABLE_NOW)
        await_queries(query)
        return query.lastProgress

    return process_messages


def delete_last_commit(job_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.rglob("commits"):
        last_batch_id = max(
            (
                commit_file.name
                for commit_file in commits_dir.iterdir()
                if commit_file.name.isdigit()
            ),
            key=int,
        )
        (commits_dir / last_batch_id).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", LATENESS_INSENSITIVE_JOBS + WATERMARKED_JOBS)
def test_incremental_runs_with_crash_recovery_match_batch_result(spark, tmp_path, name):
    messages = (
        generate_on_time_messages(seed=2)
        if name in WATERMARKED_JOBS
        else generate_adversarial_tables(seed=2)["fleet_messages"]
    )
    messages.sort(key=itemgetter(*ARRIVAL_ORDER))
    data_dir = write_data_folder(tmp_path / "data")
    job = get_all_jobs()[name]
    for batch_index in range(3):
        batch = messages[
            len(messages) * batch_index // 3 : len(messages) * (batch_index + 1) // 3
        ]
        pq.write_table(
            make_arrow_table(batch, MESSAGE_SCHEMA),
            f"{data_dir}/fleet_messages.parquet/new-{batch_index}.parquet",
        )
        if batch_index == 2:
            delete_last_commit(tmp_path / "job")
        # stream_untested_builds assumes the message log is complete up to `now`.
        job_kwargs = (
            {"now": utc(str(batch[-1]["received_at"]))}
            if job is stream_untested_builds and batch_index < 2
            else {}
        )
        result_df = job(spark, data_dir, folder=str(tmp_path / "job"), **job_kwargs)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_reference_sql(job), data_dir)


def test_late_build_updates_window_until_watermark_passes(spark, inbox, tmp_path):
    def process_and_get_counts(*event_times):
        inbox.deliver(message(build(event_time)) for event_time in event_times)
        windows_df = aggregate_minute_build_health(
            extract_builds(inbox.source.stream(spark))
        )
        table = WindowTable(windows_df, DEVICE_KEY, str(tmp_path / "minutes"))
        query = table.start(AVAILABLE_NOW)
        await_queries(query)
        counts = {
            f"{end:%H:%M}": count
            for end, count in collect_rows(table.read(), "window_end", "build_count")
        }
        return counts, query.lastProgress.stateOperators[0].numRowsTotal

    assert process_and_get_counts("12:00:10", "12:00:50", "12:01:00") == (
        {"12:01": 2, "12:02": 1},
        2,
    )
    assert process_and_get_counts("12:00:30", "12:11:00") == (
        {"12:01": 3, "12:02": 1, "12:12": 1},
        3,
    )
    assert process_and_get_counts("12:00:40", "12:01:00", None) == (
        {"12:01": 3, "12:02": 2, "12:12": 1},
        2,
    )


@pytest.mark.parametrize(
    ("max_clock_lead", "live_minutes"),
    [
        (None, {"wrong clock": at("2027-03-18 12:01")}),
        (CLOCK_LEAD, {"A1": at("12:01"), "wrong clock": at("12:01")}),
    ],
)
def test_future_dated_build_closes_current_windows_unless_clock_skew_guard_is_set(
    spark, inbox, tmp_path, max_clock_lead, live_minutes
):
    lake = LakeFolder(str(tmp_path / "lake"))
    store = DeviceStore(spark, str(tmp_path / "live"))
    checkpoint_dir = str(tmp_path / "checkpoints")
    settings = IngestSettings(
        inbox.source,
        lake,
        store,
        checkpoint_dir,
        AVAILABLE_NOW,
        AVAILABLE_NOW,
        max_clock_lead=max_clock_lead,
    )
    for event in build("2027-03-18 12:00", hardware="wrong clock"), build("12:00"):
        inbox.deliver([message(event, "12:00")])
        run_ingest(spark, settings)
    assert lake.read(spark).count() == 2
    assert_rows_equal(
        store.read(utc_now()).select("hardware", "window_end"), live_minutes.items()
    )


def test_clock_skew_guard_keeps_replayed_builds_without_arrival_time(
    spark, inbox, tmp_path
):
    lake = LakeFolder(str(tmp_path / "lake"))
    store = DeviceStore(spark, str(tmp_path / "live"))
    publish_events(make_df(spark, [build("12:00")] * 3), inbox.source)
    checkpoint_dir = str(tmp_path / "checkpoints")
    run_ingest(
        spark,
        IngestSettings(
            inbox.source,
            lake,
            store,
            checkpoint_dir,
            AVAILABLE_NOW,
            AVAILABLE_NOW,
            max_clock_lead=CLOCK_LEAD,
        ),
    )
    assert collect_rows(store.read(utc_now()), "build_count") == [(3,)]


@pytest.mark.parametrize(
    "name",
    ["stream_sliding_flake_rate", "stream_branch_sessions", "stream_build_test_join"],
)
def test_clock_skew_guard_keeps_future_dated_and_on_time_events(spark, tmp_path, name):
    events_by_arrival = {
        "11:50": [build("11:50", event_id="before", branch="trunk")],
        "11:51": [
            run("2027-03-18 12:01", build_event_id="ahead"),
            build("2027-03-18 12:00", branch="trunk"),
        ],
        "11:55": [
            build("2027-03-18 12:00", event_id="ahead"),
            build("11:55", event_id="after", branch="trunk"),
        ]
        + [run("11:55", build_event_id=build_id) for build_id in ("before", "after")],
    }
    data_dir = write_data_folder(tmp_path / "data")
    job = get_all_jobs()[name]
    for batch_index, (received_at, events) in enumerate(events_by_arrival.items()):
        messages = make_arrow_table(
            (message(event, received_at) for event in events), MESSAGE_SCHEMA
        )
        pq.write_table(
            messages, f"{data_dir}/fleet_messages.parquet/new-{batch_index}.parquet"
        )
        result_df = job(
            spark, data_dir, folder=str(tmp_path / "job"), max_clock_lead=CLOCK_LEAD
        )
    assert_matches_sql(result_df, get_reference_sql(job), data_dir)


def test_clock_skew_guard_counts_future_dated_events(spark, feed, tmp_path):
    tracker = BranchSessions(
        spark, str(tmp_path / "sessions"), max_clock_lead=CLOCK_LEAD
    )
    builds = [
        build(event_time, branch="trunk")
        for event_time in ("12:05", "12:05:01", "18:00")
    ]
    progress = feed(tracker, *(message(event, "12:00") for event in builds))
    assert progress.observedMetrics["build_clocks"]["dated_ahead"] == 2


def test_long_running_query_processes_one_file_per_batch(spark, inbox, tmp_path):
    lake = LakeFolder(str(tmp_path / "lake"))
    source = MessageFolder(inbox.source.path, files_per_batch=1)
    for event_time in ("12:00", "12:01", "12:02"):
        inbox.deliver([message(build(event_time))])
    query = start_lake_stream(
        source.stream(spark),
        lake,
        str(tmp_path / "checkpoint"),
        timedelta(milliseconds=100),
    )
    try:
        query.processAllAvailable()
        assert (
            query.isActive,
            lake.read(spark).count(),
            len(lake.read(spark).inputFiles()),
        ) == (True, 3, 3)
    finally:
        query.stop()


def test_ingest_stops_all_queries_when_a_sink_fails(spark, inbox, tmp_path):
    class FailingStore(DeviceStore):
        def upsert(self, minutes, now):
            raise OSError("the store is down")

    inbox.deliver([message(build("12:00:00"))])
    lake = LakeFolder(str(tmp_path / "lake"))
    store = FailingStore(spark, str(tmp_path / "live"))
    with pytest.raises(StreamingQueryException, match="the store is down"):
        run_ingest(
            spark,
            IngestSettings(inbox.source, lake, store, str(tmp_path / "checkpoints")),
        )
    assert not spark.streams.active


def test_missing_message_log_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_raw_lake(spark, str(tmp_path))


def test_named_table_resumes_only_from_its_own_checkpoint(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", fleet_messages=[message(build("12:00"))]
    )
    table_name = make_unique_name("streamed")
    for _ in range(2):
        stream_raw_table(
            spark, data_dir, str(tmp_path / "job"), table_name, table_format="orc"
        )
    assert all(path.endswith(".orc") for path in spark.table(table_name).inputFiles())
    assert (spark.table(table_name).count(), len(spark.table(table_name).columns)) == (
        1,
        16,
    )
    with pytest.raises(ValueError, match="already exists"):
        stream_raw_table(spark, data_dir, table=table_name)


def test_quarantine_routes_every_message_and_preserves_raw_payload(
    spark, feed, tmp_path
):
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    # Synthetic corrupt payload.
    corrupt_payload = b"\xff\xfe half a message"
    feed(
        quarantine, message(build("12:00:00", event_id="b1")), message(corrupt_payload)
    )
    assert collect_rows(quarantine.accepted.read(), "event_id") == [("b1",)]
    assert collect_rows(quarantine.rejected.read(), "reason", "msg_value") == [
        ("unreadable", corrupt_payload)
    ]


def test_failure_streak_alert_opens_updates_and_clears_across_restarts(
    spark, feed, tmp_path
):
    def process_and_get_alerts(received_at, *outcomes):
        streaks = FailureStreaks(spark, str(tmp_path / "streaks"))
        feed(
            streaks,
            *(
                message(build(None, success=outcome), received_at)
                for outcome in outcomes
            ),
        )
        return sorted(collect_rows(streaks.alerts().drop(*DEVICE_KEY)))

    assert process_and_get_alerts("12:00", False, True, False, None) == []
    assert process_and_get_alerts("12:01", False) == [(1, at("12:01"), 3, None)]
    assert process_and_get_alerts("12:02") == [(1, at("12:01"), 3, None)]
    assert process_and_get_alerts("12:03", False, True, False, False, False) == [
        (1, at("12:01"), 4, at("12:03")),
        (2, at("12:03"), 3, None),
    ]


def test_untested_build_is_emitted_once_and_only_after_deadline(spark, feed, tmp_path):
    def process_events(received_at, *events):
        monitor = UntestedBuilds(spark, str(tmp_path / "untested"))
        feed(monitor, *(message(event, received_at) for event in events))
        output_df, state_df = monitor.tables()
        return (
            sorted(collect_rows(output_df, "event_id")),
            state_df.dropna(subset="build_id").count(),
        )

    builds = [
        build("10:00:00", event_id=build_id) for build_id in ("tested late", "untested")
    ]
    assert process_events("10:00:00", *builds) == ([], 2)
    assert (
        process_events("10:40:00", run("10:30:00", build_event_id="tested late"))[0]
        == []
    )
    assert process_events("10:40:01", run("10:30:01", build_event_id="untested"))[
        0
    ] == [("untested",)]
    assert process_events("12:00:00", *builds) == ([("untested",)], 0)


def test_alerts_are_written_once_after_deadline_when_source_is_idle(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data",
        fleet_messages=[message(build("11:00", event_id="last"), "11:00")],
    )
    job_dir = str(tmp_path / "job")
    for now, expected_alerts in [
        ("11:40:00", []),
        ("11:40:01", [("last",)]),
        ("13:00:00", [("last",)]),
    ]:
        assert (
            collect_rows(
                stream_untested_builds(spark, data_dir, job_dir, utc(now)), "event_id"
            )
            == expected_alerts
        )
        assert (
            collect_rows(spark.read.parquet(f"{job_dir}/output/*"), "event_id")
            == expected_alerts
        )


def test_deduplication_state_stores_event_ids_without_payload(spark, feed, tmp_path):
    feed(
        DeduplicatedEvents(spark, str(tmp_path / "unique")),
        message(build("12:00", event_id="e1", branch="work/long")),
    )
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "unique" / "checkpoint")
    )
    assert collect_rows(state_df, "key.event_id") == [("e1",)]
    assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {"timestamp"}


def test_late_build_merges_open_sessions_and_closed_sessions_are_evicted(
    spark, feed, tmp_path
):
    def process_and_get_sessions(*event_times):
        tracker = BranchSessions(spark, str(tmp_path / "sessions"))
        feed(
            tracker,
            *(
                message(build(event_time, branch="trunk", commit_sha="c1"))
                for event_time in event_times
            ),
        )
        sessions = sorted(
            collect_rows(
                tracker.sessions(), "first_build_ts", "build_count", "commit_count"
            )
        )
        return sessions, tracker.tables().state.count()

    assert process_and_get_sessions("12:00", "12:15") == (
        [(at("12:00"), 1, 1), (at("12:15"), 1, 1)],
        2,
    )
    assert process_and_get_sessions("12:05") == ([(at("12:00"), 3, 1)], 2)
    assert process_and_get_sessions("13:00") == (
        [(at("12:00"), 3, 1), (at("13:00"), 1, 1)],
        1,
    )
    assert process_and_get_sessions("12:16") == (
        [(at("12:00"), 3, 1), (at("13:00"), 1, 1)],
        1,
    )


def test_expired_keys_are_evicted_from_live_keys(spark, feed, tmp_path):
    tracker = KeyLifetimes(spark, str(tmp_path / "lives"))
    feed(
        tracker,
        message(build("09:00"), "10:00"),
        message(build("09:00", hardware="B2"), "10:00"),
    )
    feed(tracker, message(build("09:00"), "11:00"))
    assert collect_rows(tracker.tables().state, "hardware", "live_from") == [
        ("A1", at("11:00"))
    ]
    assert [
        tracker.live_keys(utc(now)).count() for now in ("11:59:59", "12:00:00")
    ] == [1, 0]
    assert_rows_equal(
        tracker.lives(utc("11:30")).select("hardware", "expires_at", "still_live"),
        [
            ("A1", at("11:00"), False),
            ("B2", at("11:00"), False),
            ("A1", at("12:00"), True),
        ],
    )


def test_join_key_skewed_after_restart_is_distributed_across_tasks(
    spark, feed, tmp_path
):
    hot_key = "soak" * 100
    path = str(tmp_path / "matches")
    feed(BuildRuns(spark, path), message(build("12:00", event_id=hot_key)))
    with configured(spark, {"spark.sql.shuffle.partitions": "100"}):
        table = BuildRuns(spark, path)
        feed(
            table, *(message(run("12:05", build_event_id=hot_key)) for _ in range(400))
        )
    rows_per_task = [
        row_count
        for _, row_count in collect_rows(
            table.read().groupBy("_metadata.file_path").count()
        )
    ]
    assert sum(rows_per_task) == 400 and len(rows_per_task) > 2

    feed(table, message(build("12:00", event_id=hot_key)))
    assert table.read().count() == 800


def test_stream_join_evicts_expired_state(spark, feed, tmp_path):
    table = BuildRuns(spark, str(tmp_path / "matches"))
    for build_id, event_time in [
        ("old", "10:00"),
        ("new", "12:00"),
        ("newer", "12:01"),
    ]:
        progress = feed(
            table,
            message(run(event_time, build_event_id=build_id)),
            message(build(event_time, event_id=build_id)),
        )
    assert (table.read().count(), progress.stateOperators[0].numRowsTotal) == (
        3,
        2 + 2 * table.lanes(),
    )


def test_replay_latency_is_backlog_age_plus_processing_time(spark, tmp_path, caplog):
    messages = [
        message(build("11:59"), "11:59:00"),
        message(build("11:00"), "11:00:00"),
        message(run("11:00")),
    ]
    data_dir = write_data_folder(tmp_path, fleet_messages=messages)
    started_at = utc_now()
    view_metrics = (
        stream_live_freshness(spark, data_dir).where("scope = 'view'").first()
    )
    elapsed_seconds = (utc_now() - started_at).total_seconds()
    assert (
        view_metrics.build_count,
        view_metrics.shown_builds,
        view_metrics.alert,
    ) == (2, 2, "slow")
    assert (
        1830
        < view_metrics.avg_wait_seconds
        < view_metrics.avg_latency_seconds
        < 1830 + elapsed_seconds
    )
    assert "slow for the whole view" in caplog.text


def test_backlog_alert_fires_even_for_dropped_late_builds_then_clears(
    spark, inbox, tmp_path
):
    lake = LakeFolder(str(tmp_path / "lake"))
    store = DeviceStore(spark, str(tmp_path / "live"))
    receipt_log = get_receipt_log(spark, str(tmp_path / "receipts"))

    def ingest(now):
        io_args = inbox.source, lake, store, str(tmp_path / "checkpoints")
        run_ingest(
            spark,
            IngestSettings(
                *io_args,
                AVAILABLE_NOW,
                AVAILABLE_NOW,
                clock=lambda: utc(now),
                receipts=receipt_log,
            ),
        )

    def get_view_metrics(now):
        report_df = build_freshness_report(
            inbox.source.read(spark), receipt_log.read(), utc(now)
        ).where("scope = 'view'")
        return collect_rows(
            report_df,
            "shown_builds",
            "too_late_builds",
            "waiting_builds",
            "max_latency_seconds",
            "alert",
        )[0]

    inbox.deliver([message(build("11:30"), "11:30:00")])
    ingest("11:30:05")
    inbox.deliver([message(build("11:01"), "11:01:00", msg_partition=1)])
    assert get_view_metrics("11:30:30") == (1, 0, 1, 5.0, "stale")
    ingest("11:31:00")
    assert get_view_metrics("11:31:00") == (1, 1, 0, 1800.0, "slow")
    inbox.deliver([message(build("11:36"), "11:36:00")])
    ingest("11:36:02")
    assert get_view_metrics("11:36:10") == (2, 1, 0, 2.0, None)
    assert get_view_metrics("11:41:03") == (2, 1, 0, None, "stale")
