"""Tests for message log jobs using small inputs and hand-computed expected rows."""

from tests.builders import at, build, message, run
from tests.comparison import assert_rows_equal

A1 = ("alpha", "A1")
TOPIC = "fleet.events.alpha"


def test_clock_offsets_flag_only_builds_over_ten_minutes_ahead(answer):
    events = [
        build("11:59"),
        build("12:00"),
        build("12:10"),
        build("12:10:01"),
        run("13:00"),
        build(None),
    ]
    result = answer(
        "device_clock_offsets",
        fleet_messages=[message(event, "12:00") for event in events],
    )
    assert_rows_equal(result, [(*A1, 5, 600.0, 3600.0, 3, 1)])


def test_restart_restores_window_state_and_watermark(answer):
    before_restart = [build("11:00"), run("12:00"), build("10:49:30")]
    after_restart = [
        build("11:00:40", success=None),
        build("10:49:59"),
        build("10:50"),
        None,
    ]
    messages = [message(event, "11:00:29") for event in before_restart] + [
        message(event, "11:00:30") for event in after_restart
    ]
    assert_rows_equal(
        answer("stream_restart_recovery", fleet_messages=messages),
        [
            (at("11:01"), *A1, 1, 2, 2, 1),
            (at("12:01"), *A1, 1, 1, 0, 0),
            (at("10:50"), *A1, 1, 2, 1, 1),
            (at("10:51"), *A1, 0, 1, 1, 1),
            (None, None, None, 0, 1, 0, 0),
        ],
    )


def test_lateness_uses_watermark_from_prior_batches_only(answer):
    batches = {
        "10:29:59": ["10:20", "09:00"],
        "10:30": ["10:09:59", "10:10"],
        "11:30": ["09:00", "10:10:30", None],
    }
    messages = [
        message(build(ts), received_at)
        for received_at, event_times in batches.items()
        for ts in event_times
    ]
    assert_rows_equal(
        answer(
            "stream_late_build_policy",
            fleet_messages=[*messages, message(run("12:00"), "10:00")],
        ),
        [
            (at("10:21"), *A1, 1, 1, 0),
            (at("09:01"), *A1, 1, 1, 1),
            (at("10:10"), *A1, 0, 0, 1),
            (at("10:11"), *A1, 2, 2, 0),
        ],
    )


def test_cold_path_includes_last_31_days_and_future_dates(answer):
    events = [
        build("2026-02-15 23:59:59"),
        build("2026-02-16 00:00", duration_seconds=-100.0),
        build("2026-02-16 01:00", duration_seconds=100.0, success=None),
        build("2027-01-01 00:00", platform=None),
    ]
    assert_rows_equal(
        answer(
            "messages_to_trends",
            fleet_messages=[
                *map(message, events),
                message(build("10:00"), topic="other"),
            ],
        ),
        [("2026-02-16", "alpha", 2, 0.5, 90.0), ("2027-01-01", None, 1, 1.0, None)],
    )


def test_hot_path_weights_rates_but_not_durations_by_build_count(answer):
    events = [build("11:00", duration_seconds=60.0, success=i > 0) for i in range(19)]
    events += [
        build("10:30"),
        build("11:30", hardware="B2"),
        build("10:59:59", hardware="expired"),
    ]
    events += [build("11:30", platform=None, success=None, duration_seconds=30.0)]
    assert_rows_equal(
        answer("stream_dashboard_summary", fleet_messages=list(map(message, events))),
        [
            ("platform", "alpha", 2, 20, 0.95, 30.0, "good"),
            ("platform", None, 1, 1, 0.0, 30.0, "bad"),
            ("fleet", None, 3, 21, 19 / 21, 30.0, "warn"),
        ],
    )


def test_each_run_is_assigned_to_six_sliding_windows(answer):
    events = [
        run("10:29:59.999999", flaky=True),
        run("10:30"),
        run(None),
        build("10:30"),
    ]
    shared_windows = [
        (at(f"10:{minute:02}"), "Smoke", "alpha", 2, 1, 0.5)
        for minute in (5, 10, 15, 20, 25)
    ]
    assert_rows_equal(
        answer("stream_sliding_flake_rate", fleet_messages=list(map(message, events))),
        [
            (at("10:00"), "Smoke", "alpha", 1, 1, 1.0),
            *shared_windows,
            (at("10:30"), "Smoke", "alpha", 1, 0, 0.0),
        ],
    )


def test_offset_gaps_are_detected_per_topic_partition(answer):
    received_at_by_offset = {90_000: "10:00", 5: "10:01", 6: "10:02"}
    messages = [
        message(None, ts, msg_offset=offset)
        for offset, ts in received_at_by_offset.items()
    ]
    messages += [message(None, topic="other", msg_offset=offset) for offset in (1, 9)]
    messages.append(message(None, msg_offset=7, msg_partition=1))
    expected = [(TOPIC, 0, 7, 89_999, 89_993, at("10:02"), at("10:00"))]
    assert_rows_equal(answer("topic_offset_gaps", fleet_messages=messages), expected)


def test_delivery_lag_thresholds_exclude_exactly_ten_minutes(answer):
    messages = [
        message(build(ts), "12:00") for ts in ("12:01", "12:01", None, "11:51", "11:50")
    ]
    messages.append(message(run("11:40"), "12:00", msg_partition=1))
    assert_rows_equal(
        answer("delivery_lag_profile", fleet_messages=messages),
        [(TOPIC, 5, 540.0, 1080.0, 2, 1, 2, 1)],
    )


def test_reconciliation_flags_event_id_if_any_message_has_no_match_in_lake(answer):
    unchanged = build("10:00", event_id="same")
    changed = build("10:00", event_id="changed")
    lake_events = [
        unchanged,
        {**unchanged, "branch": "older"},
        changed,
        build("10:00", event_id="only stored"),
    ]
    published_events = [
        unchanged,
        unchanged,
        changed,
        {**changed, "success": None},
        build(None, event_id="new"),
        build(None),
    ]
    assert_rows_equal(
        answer(
            "reconcile_messages_with_lake",
            lake_events,
            fleet_messages=list(map(message, published_events)),
        ),
        [
            ("same", 2, 2, "same"),
            ("changed", 2, 1, "differs"),
            ("new", 1, 0, "missing"),
        ],
    )


def test_reconciliation_detects_column_shift_and_ignores_sign_of_zero(answer):
    lake_events = [
        build("10:00", event_id="moved", branch="abc"),
        build("10:00", event_id="zero", queue_seconds=-0.0),
    ]
    published_events = [
        build("10:00", event_id="moved", commit_sha="abc"),
        build("10:00", event_id="zero", queue_seconds=0.0),
    ]
    assert_rows_equal(
        answer(
            "reconcile_messages_with_lake",
            lake_events,
            fleet_messages=list(map(message, published_events)),
        ),
        [("moved", 1, 1, "differs"), ("zero", 1, 1, "same")],
    )
