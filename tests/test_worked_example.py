"""Worked example with twelve events and hand-computed expected results."""

from datetime import date

import pytest
from rigwatch.plans.serving.live import look_up_devices, rebuild_hashes
from rigwatch.schema import DEVICE_SCHEMA
from tests.builders import build, make_builds_df, make_df, run, utc
from tests.comparison import assert_rows_equal

TODAY = date(2026, 3, 18)
NOW = utc("12:02:00")
EVENTS = [
    build("12:00:10", duration_seconds=100.0),
    build("12:00:50", duration_seconds=200.0, success=False),
    build("12:01:00", duration_seconds=300.0),
    build("12:01:30", duration_seconds=400.0, success=None),
    build("12:01:20", duration_seconds=500.0, hardware="A2"),
    build("12:01:40", duration_seconds=50.0, platform="beta"),
    build("2026-03-17 23:59:59", platform="gamma", success=False),
    run("12:01:50", flaky=True),
    run("2026-03-11 00:00:00", flaky=False),
    run("2026-03-10 23:59:59", flaky=True),
    run("2026-03-19 00:00:00"),
    run("12:01:55", platform="beta", suite="Logic", flaky=False),
]


@pytest.fixture(scope="module")
def hashes(spark):
    return rebuild_hashes(make_builds_df(spark, EVENTS), NOW)


def test_lookup_returns_404_for_expired_device(spark, hashes):
    devices_df = make_df(
        spark,
        [{"platform": platform, "hardware": "A1"} for platform in ("beta", "gamma")],
        DEVICE_SCHEMA,
    )
    assert_rows_equal(
        look_up_devices(hashes, devices_df, NOW),
        [
            ("beta", "A1", 200, "2026-03-18 12:02:00", 1, 1.0, 50.0),
            ("gamma", "A1", 404, None, None, None, None),
        ],
    )
