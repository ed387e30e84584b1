"""Tests for the test-run analytics jobs, using small inputs and hand-computed expected rows."""

from datetime import date

from tests.builders import at, build, run
from tests.comparison import assert_rows_equal

A1 = ("alpha", "A1")
EARLIER = "2026-03-09 23:59:59"
RECENT = "2026-03-10 00:00"


def failures(**builds_by_suite):
    pairs = (
        (suite, build_id)
        for suite, build_ids in builds_by_suite.items()
        for build_id in build_ids
    )
    return [
        run(None, suite=suite, build_event_id=str(build_id), passed=False)
        for suite, build_id in pairs
    ]


def test_cofailure_pairs_count_distinct_builds_with_explicit_failures(answer):
    non_failing_runs = [
        run(None, suite="c", build_event_id="1", passed=None),
        run(None, suite="a", build_event_id="1"),
    ]
    events = failures(a="1123", B="124", c="5") + non_failing_runs
    assert_rows_equal(
        answer("suite_cofailure_pairs", events), [("B", "a", 3, 3, 2, 0.5)]
    )


def test_cofailure_groups_require_two_shared_builds_and_one_percent_overlap(answer):
    events = failures(wide=range(200), edge=[0, 1], chain=[198, 199, 0], once=[5])
    events += failures(wider=range(300, 501), short=[300, 301])
    assert_rows_equal(
        answer("cofailure_suite_groups", events),
        [("wide", "chain", 3, 200), ("edge", "chain", 3, 2), ("chain", "chain", 3, 3)]
        + [
            ("once", "once", 1, 1),
            ("wider", "wider", 1, 201),
            ("short", "short", 1, 2),
        ],
    )


def test_duplicate_build_does_not_cause_join_fanout(answer):
    events = [
        build("10:05", event_id="b", success=False),
        build("10:00", event_id="b"),
        *[
            run(
                "09:00",
                build_event_id="b",
                passed=False,
                flaky=True,
                duration_seconds=2.5,
            )
        ]
        * 2,
        run(None, build_event_id="b", suite=None, passed=None, crash_on_test=True),
        build(None, event_id="untested", success=None),
        run("10:00", build_event_id="unknown"),
    ]
    assert_rows_equal(
        answer("build_test_outcomes", events),
        [
            ("b", at("10:00"), True, 3, 1, 2, 2, 1, 5.0, at("09:00")),
            ("untested", None, False, 0, 0, 0, 0, 0, None, None),
        ],
    )


def test_daily_rate_denominators_include_null_flags(answer):
    events = [
        run("00:00", flaky=True, duration_seconds=-10.0),
        run("23:59:59.999999", passed=None, crash_on_test=True, duration_seconds=10.0),
        run("12:00", passed=False, flaky=True),
        run(None, suite=None),
    ]
    assert_rows_equal(
        answer("daily_suite_health", events),
        [
            (date(2026, 3, 18), "Smoke", "alpha", 3, 1 / 3, 2 / 3, 1 / 3, 9.0),
            (None, None, "alpha", 1, 1.0, 0.0, 0.0, None),
        ],
    )


def test_run_is_attributed_to_min_branch_of_its_build(answer):
    events = [
        *(
            build(None, event_id="b", branch=branch)
            for branch in ("work/x", "trunk", None)
        ),
        *(
            run(None, build_event_id="b", suite=None, passed=passed)
            for passed in (False, None)
        ),
        run(None, suite=None, flaky=True),
        run(None, build_event_id="unknown", passed=False),
    ]
    assert_rows_equal(
        answer("branch_test_health", events),
        [
            ("trunk", None, 2, 1, 0, 0.5, 0.5),
            (None, None, 1, 0, 1, 0.0, 0.5),
            (None, "Smoke", 1, 1, 0, 1.0, None),
        ],
    )


def test_heavy_hitter_threshold_is_half_a_percent_of_failures(answer):
    events = (
        failures(most=range(992), edge=range(5), few=range(3))
        + [run(None, suite="few", passed=None)] * 9
    )
    assert_rows_equal(
        answer("approx_heavy_failing_suites", events),
        [("most", *A1, 992, 1000), ("edge", *A1, 5, 1000)],
    )


def test_classifies_flake_rate_trend_between_periods(answer):
    flags_by_suite = {
        "up": ("n", "yn"),
        "down": ("y", "yn"),
        "flat": ("ynn", "yynnnn"),
        "new": ("", "n"),
        "gone": ("y", ""),
    }
    events = [
        run(event_time, suite=suite, flaky=flag == "y" or None)
        for suite, periods in flags_by_suite.items()
        for event_time, period_flags in zip((EARLIER, RECENT), periods)
        for flag in period_flags
    ]
    assert_rows_equal(
        answer(
            "flake_rate_movers",
            [*events, run("2026-03-01 23:59", suite="new"), run("00:00", suite="gone")],
        ),
        [
            ("up", *A1, 2, 1, 0.5, 0.0, "up"),
            ("down", *A1, 2, 1, 0.5, 1.0, "down"),
            ("flat", *A1, 6, 3, 1 / 3, 1 / 3, "flat"),
            ("new", *A1, 1, 0, 0.0, None, "new"),
            ("gone", *A1, 0, 1, None, 1.0, "gone"),
        ],
    )


def test_rerun_flips_order_failures_first_on_ties_and_ignore_duplicates(answer):
    tied_outcomes = [
        ("10:00", True),
        ("10:01", True),
        ("10:01", False),
        ("10:02", None),
    ]
    events = [
        run(event_time, build_event_id="tied", passed=passed)
        for event_time, passed in tied_outcomes
    ]
    events += [run("10:00", build_event_id="copied")] * 2
    events += [
        run("10:00", build_event_id="flagged", passed=False),
        run("10:01", build_event_id="flagged", flaky=True),
    ]
    assert_rows_equal(answer("rerun_flips", events), [("Smoke", 3, 2, 2, 3, 1)])


def test_wasted_time_ranks_by_rounded_duration_with_nulls_last_on_ties(answer):
    events = [
        run(None, suite=None, flaky=True, duration_seconds=25.001),
        run(None, suite="b", crash_on_test=True, duration_seconds=24.999),
        run(None, suite="c", flaky=True, crash_on_test=True, duration_seconds=50.0),
        run(None, suite="c", duration_seconds=7.0),
        run(None, suite="d", flaky=True, duration_seconds=0.0),
    ]
    assert_rows_equal(
        answer("wasted_test_time", events),
        [
            (1, "c", *A1, 1, 50.0, 57.0, 0.5),
            (2, "b", *A1, 1, 24.999, 24.999, 0.74999),
            (3, None, *A1, 1, 25.001, 25.001, 1.0),
        ],
    )


def test_duration_regression_requires_20_percent_slowdown_and_three_passing_runs(
    answer,
):
    durations_by_suite = {
        "edge": ([1, 3, 90], [3, 3.5, 3.7, 9]),
        "fine": ([10] * 3, [11.9] * 3),
        "few": ([1, 1, 0], [9] * 3),
    }
    events = [
        run(event_time, suite=suite, duration_seconds=float(seconds))
        for suite, periods in durations_by_suite.items()
        for event_time, period_durations in zip((EARLIER, RECENT), periods)
        for seconds in period_durations
    ]
    assert_rows_equal(
        answer(
            "suite_duration_regressions",
            [*events, run(EARLIER, suite="few", passed=None, duration_seconds=1.0)],
        ),
        [
            ("edge", *A1, 4, 3, 3.6, 3.0, 1.2, True),
            ("fine", *A1, 3, 3, 11.9, 10.0, 1.19, False),
        ],
    )
