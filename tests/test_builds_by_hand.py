"""Test build and capacity jobs on small inputs with hand-computed expected rows."""

from datetime import date
from math import sqrt

from tests.builders import at, build, run
from tests.comparison import assert_rows_equal

A1, B2 = ("alpha", "A1"), ("alpha", "B2")
LISTED_DEVICES = [{"platform": "alpha", "hardware": name} for name in ("A1", "B2")]
DAY = date(2026, 3, 18)


def test_feedback_time_deduplicates_successful_builds_keeping_the_earliest(answer):
    events = [
        build("10:00", event_id="a", queue_seconds=10.0, duration_seconds=30.0),
        build("10:05", event_id="a", queue_seconds=999.0),
        *(run(time, build_event_id="a") for time in ("10:01", "10:09", None)),
        build("11:00", event_id="b", queue_seconds=-5.0, duration_seconds=200.0),
        run("11:00", build_event_id="b"),
        build("11:00", event_id="tested too early"),
        run("10:59", build_event_id="tested too early"),
        build("11:00", event_id="untested", platform=None),
        build("11:00", event_id="failed", success=None),
    ]
    expected = [(DAY, "alpha", 3, 2, 150.0, 195.0), (DAY, None, 1, 0, None, None)]
    assert_rows_equal(answer("build_feedback_time", events), expected)


def test_branch_stays_broken_when_success_and_failure_share_a_timestamp(answer):
    outcomes = [
        ("10:00", True),
        ("10:10", None),
        ("10:20", True),
        ("10:20", False),
        ("10:30:00.5", True),
    ]
    events = [
        build(time, branch="trunk", success=success)
        for time, success in outcomes + [("10:40", False)] * 2
    ]
    assert_rows_equal(
        answer("broken_branch_recovery", [*events, build("10:50", success=False)]),
        [
            ("trunk", *A1, at("10:10"), at("10:20"), 2, at("10:30:00.5"), 1200.5),
            ("trunk", *A1, at("10:40"), at("10:40"), 2, None, None),
        ],
    )


def test_last_green_commit_is_strictly_earlier_with_ties_broken_by_lowest_sha(answer):
    builds = [
        ("10:00", "c2", True),
        ("10:00", "c1", True),
        ("10:00", "c3", False),
        *[("11:00", "c1", None)] * 2,
    ]
    events = [
        build(time, branch="trunk", commit_sha=sha, success=success)
        for time, sha, success in builds
    ]
    assert_rows_equal(
        answer(
            "last_green_commit",
            [*events, build("10:30", branch="trunk", commit_sha="c4", hardware="B2")],
        ),
        [
            (None, at("10:00"), "trunk", *A1, "c3", None, None, False),
            (None, at("11:00"), "trunk", *A1, "c1", at("10:00"), "c1", True),
        ],
    )


def test_commit_status_uses_only_the_latest_builds_per_device(answer):
    events = [
        build("10:00", commit_sha="retried", success=False),
        build("10:10", commit_sha="retried", signing_ok=True),
        build("10:00", commit_sha="tied", signing_ok=True),
        build("10:00", commit_sha="tied", success=None),
        build("10:05", commit_sha="tied", hardware=None),
        build("10:00", commit_sha="unsigned"),
        build(None, commit_sha="unsigned", success=False),
    ]
    assert_rows_equal(
        answer("commit_status", events),
        [
            ("retried", 2, 1, 0, 0, "ready", at("10:00"), at("10:10")),
            ("tied", 3, 2, 1, 1, "failed", at("10:00"), at("10:05")),
            ("unsigned", 1, 1, 0, 1, "unsigned", at("10:00"), at("10:00")),
        ],
    )


def test_reports_only_device_gaps_longer_than_one_hour(answer):
    times = [
        "2026-02-01 10:00",
        "2026-02-02 01:00",
        "2026-02-02 02:00:00.5",
        "2026-03-17 11:00",
        None,
    ]
    events = [
        *map(build, times),
        run("2026-03-01 00:00", hardware="B2"),
        build("2026-03-01 00:00", hardware="X"),
    ]
    assert_rows_equal(
        answer("silent_device_gaps", events, device_types=LISTED_DEVICES),
        [
            (*A1, at(times[1]), at(times[2]), 3600.5, False),
            (*A1, at(times[2]), at(times[3]), 43 * 86_400 + 9 * 3600 - 0.5, False),
            (*B2, at("2026-02-02 00:00"), at("2026-03-17 12:00"), 43.5 * 86_400, True),
        ],
    )


def test_worst_device_ties_are_broken_by_most_builds_then_name(answer):
    half_successful = [build("10:00"), build("10:59:59", success=None)]
    events = (
        half_successful
        + [{**event, "hardware": "B2"} for event in half_successful * 2]
        + [build("10:00", hardware="X", success=False)]
    )
    events += [build("11:00", hardware=name) for name in ("B2", "A1")]
    assert_rows_equal(
        answer("worst_device_each_hour", events, device_types=LISTED_DEVICES),
        [(at("10:00"), *B2, 4, 0.5, 2, 0.5), (at("11:00"), *A1, 1, 1.0, 2, 1.0)],
    )


def test_device_is_unhealthy_at_a_z_score_of_exactly_three(answer):
    events = [build(None, hardware=None, success=None)] * 3 + [build(None)] * 6
    assert 1 / sqrt(1 / 3 * 2 / 3 * (1 / 3 + 1 / 6)) == 3
    assert_rows_equal(
        answer("unhealthy_device_scores", events),
        [
            ("alpha", None, 3, 3, 1.0, 0.0, 3.0, True),
            (*A1, 6, 0, 0.0, 1.0, -3.0, False),
        ],
    )


def test_health_episode_ends_on_band_change_or_empty_hour(answer):
    successes_by_hour = {"08:00": 19, "09:00": 20, "10:00": 17, "11:00": 16, "13:00": 0}
    events = [
        build(time, success=i < successes)
        for time, successes in successes_by_hour.items()
        for i in range(20)
    ]
    assert_rows_equal(
        answer("health_band_episodes", events),
        [
            (*A1, at("08:00"), at("10:00"), "good", 40, 0.975),
            (*A1, at("10:00"), at("11:00"), "warn", 20, 0.85),
            (*A1, at("11:00"), at("12:00"), "bad", 20, 0.8),
            (*A1, at("13:00"), at("14:00"), "bad", 20, 0.0),
        ],
    )


def test_rollup_recomputes_percentiles_and_distinct_commits_at_every_level(answer):
    events = [
        build("10:00", commit_sha="c1", duration_seconds=100.0, signing_ok=True),
        build("10:00", commit_sha="c2", duration_seconds=200.0),
        build(
            "10:00",
            commit_sha="c1",
            duration_seconds=400.0,
            success=None,
            hardware=None,
        ),
    ]
    expected = []
    for level, keys in {
        0: (DAY, "alpha"),
        2: (DAY, None),
        4: (None, "alpha"),
        6: (None, None),
    }.items():
        expected += [
            (level, *keys, "A1", 2, 2, 1.0, 0.5, 195.0),
            (level, *keys, None, 1, 1, 0.0, None, 400.0),
            (level + 1, *keys, None, 3, 2, 2 / 3, 0.5, 380.0),
        ]
    assert_rows_equal(answer("build_health_rollup", events), expected)


def test_rolling_window_covers_current_day_and_previous_seven(answer):
    durations = [(1, -100.0), (1, 100.0), (8, 300.0), (9, 500.0), (10, None)]
    events = [
        build(f"2026-03-{day:02} 00:00", duration_seconds=seconds)
        for day, seconds in durations
    ]
    assert_rows_equal(
        answer("rolling_build_p95", events),
        [
            ("alpha", date(2026, 3, 1), 2, 0.0, 90.0),
            ("alpha", date(2026, 3, 8), 3, 100.0, 280.0),
            ("alpha", date(2026, 3, 9), 2, 400.0, 490.0),
        ],
    )


def test_slow_build_outliers_preserve_duplicates(answer):
    events = [
        build(None, duration_seconds=float(seconds))
        for seconds in (0, -5, 80, 90, 95, 100, 151, 300, 300)
    ]
    events += [
        build(None, hardware="B2", duration_seconds=seconds)
        for seconds in (10.0, 10.0, 9000.0)
    ]
    assert_rows_equal(
        answer("slow_build_outliers", events),
        [(None, None, *A1, 300.0, 100.0, 20.0, 6.745)] * 2,
    )


def test_failures_cluster_transitively_by_device_commit_and_event_id(answer):
    def make_failure(event_id, time, hardware, sha=None):
        return build(
            time, event_id=event_id, hardware=hardware, commit_sha=sha, success=False
        )

    connected = [
        make_failure("c", "10:00", "A1"),
        make_failure("b", "10:05", "A1", "x"),
        make_failure("a", "10:10", "B2", "x"),
    ]
    isolated = [
        make_failure("d", "10:15:00.000001", "B2"),
        make_failure("e", "10:00", None),
        make_failure("f", "10:00", None),
    ]
    events = [
        *connected,
        make_failure("a", "14:00", "C3"),
        *isolated,
        build("10:01", event_id="unknown", success=None),
    ]
    assert_rows_equal(
        answer("failure_incident_clusters", events),
        [(event_id, "a", 3, at("10:00"), at("14:00")) for event_id in "abc"]
        + [
            (
                event["event_id"],
                event["event_id"],
                1,
                event["timestamp"],
                event["timestamp"],
            )
            for event in isolated
        ],
    )


def test_adjacent_runs_do_not_overlap_and_peak_concurrency_spans_midnight(answer):
    events = [
        build("2026-03-01 10:00", duration_seconds=600.0),
        run("2026-03-01 10:10", duration_seconds=600.0),
        run("2026-03-01 09:55", duration_seconds=0.0004),
        *[run("2026-03-03 00:30", duration_seconds=3600.0)] * 2,
    ]
    assert_rows_equal(
        answer("farm_peak_concurrency", events),
        [
            (*A1, date(2026, 3, 1), 1, at("2026-03-01 09:50")),
            (*A1, date(2026, 3, 2), 2, at("2026-03-02 23:30")),
            (*A1, date(2026, 3, 3), 2, at("2026-03-03 00:00")),
        ],
    )


def test_peak_concurrency_handles_null_devices_duplicates_and_simultaneous_changes(
    answer,
):
    null_device_fields = {
        "platform": None,
        "hardware": None,
        "event_id": "resent",
        "duration_seconds": 60.0,
    }
    events = [
        *[run("2026-03-01 10:01", **null_device_fields)] * 2,
        *[run("2026-03-01 10:02", **null_device_fields)] * 3,
        *[run("2026-03-01 10:03", **null_device_fields)] * 3,
        *[run("2026-03-02 00:00", duration_seconds=60.0)] * 2,
        run("2026-03-04 00:00", duration_seconds=2 * 86_400.0),
        build("2026-02-02 08:00", hardware="", duration_seconds=float("inf")),
        *(
            run("2026-03-05 10:00", duration_seconds=seconds)
            for seconds in (None, 0.0, -60.0)
        ),
        run(None, duration_seconds=60.0),
    ]
    assert_rows_equal(
        answer("farm_peak_concurrency", events),
        [
            (None, None, date(2026, 3, 1), 3, at("2026-03-01 10:01")),
            (*A1, date(2026, 3, 1), 2, at("2026-03-01 23:59")),
            (*A1, date(2026, 3, 2), 1, at("2026-03-02 00:00")),
            (*A1, date(2026, 3, 3), 1, at("2026-03-03 00:00")),
            ("alpha", "", date(2026, 2, 2), 1, at("2026-02-02 00:00")),
        ],
    )


def test_device_time_is_split_across_hourly_buckets(answer):
    events = [
        build("2026-03-01 10:10", duration_seconds=900.0, queue_seconds=3600.0),
        run("2026-03-01 11:00", duration_seconds=60.0, queue_seconds=500.0),
        run("2026-03-18 00:01", duration_seconds=90.0),
    ]
    assert_rows_equal(
        answer("hourly_device_time", events),
        [
            (*A1, at("2026-03-01 08:00"), 0.0, 0.0, 300.0),
            (*A1, at("2026-03-01 09:00"), 300.0, 0.0, 3300.0),
            (*A1, at("2026-03-01 10:00"), 600.0, 60.0, 0.0),
            (*A1, at("2026-03-17 23:00"), 0.0, 30.0, 0.0),
        ],
    )


def test_queue_time_trend_skips_missing_days(answer):
    queue_times = [(1, 0.0), (1, 20.0), (2, 30.0), (3, None), (9, 100.0)]
    events = [
        build(f"2026-03-0{day} 12:00", queue_seconds=seconds)
        for day, seconds in queue_times
    ]
    assert_rows_equal(
        answer("queue_time_trend", events),
        [
            ("alpha", date(2026, 3, 1), 2, 10.0, 19.0, None, None),
            ("alpha", date(2026, 3, 2), 1, 30.0, 30.0, 10.0, 20.0),
            ("alpha", date(2026, 3, 9), 1, 100.0, 100.0, None, 10.0),
        ],
    )


def test_windows_around_a_change_include_start_and_exclude_end(answer):
    queue_times = {
        "01 11:59:59": 900.0,
        "01 12:00": 10.0,
        "03 11:59:59": 40.0,
        "03 12:00": 900.0,
    }
    events = [
        build(f"2026-03-{time}", queue_seconds=seconds, commit_sha="c1")
        for time, seconds in queue_times.items()
    ]
    events += [
        build("2026-03-02 12:00", branch="trunk", commit_sha="c1", queue_seconds=20.0),
        build("2026-03-02 13:00", branch="trunk", commit_sha="c1"),
        build("2026-03-10 12:00", branch="trunk", commit_sha="c2"),
    ]
    assert_rows_equal(
        answer("queue_time_around_change", events),
        [
            ("alpha", "c1", at("2026-03-02 12:00"), 1, 2, 10.0, 30.0, 3.0),
            ("alpha", "c2", at("2026-03-10 12:00"), 0, 0, None, None, None),
        ],
    )


def test_deduplication_keeps_latest_event_with_ties_broken_by_greatest_value(answer):
    duplicates = [
        ("10:00", "z"),
        (None, "z"),
        ("11:00", None),
        ("11:00", "a"),
        ("11:00", "a"),
        ("11:00", "B"),
    ]
    events = [
        *(build(time, event_id="e", branch=branch) for time, branch in duplicates),
        build("12:00"),
    ]
    result_df = answer("dedupe_raw_events", events).select(
        "event_id", "timestamp", "branch", "copies", "versions"
    )
    assert_rows_equal(result_df, [("e", at("11:00"), "a", 6, 5)])


def test_served_results_are_checked_only_within_their_lookback_windows(answer):
    events = [
        build("2026-02-14 23:59", platform=None, duration_seconds=1.0),
        build("2026-02-15 00:00", duration_seconds=1.0),
        build("2026-02-15 00:01"),
        run("2026-03-10 00:00", suite=None),
        run("2026-03-09 23:59", hardware=None),
    ]
    checks_df = answer("check_served_results", events)
    assert checks_df.count() == 16
    assert_rows_equal(
        checks_df.where("NOT ok").drop("ok"),
        [
            ("flaky_test", "suite", 1, 1),
            ("live_build_health", "platform", 2, 1),
            ("live_build_health", "avg_duration_seconds", 2, 1),
        ],
    )
