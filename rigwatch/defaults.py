"""Default settings and dates. Jobs expose the ones they use as parameters."""

from datetime import date, datetime, timedelta, timezone

# The regex that topic names must fully match, and the branch that changes are merged into.
TOPIC_PATTERN = "fleet.events.*"
MAIN_BRANCH = "trunk"

# Trigger intervals for the two sinks, allowed lateness for one-minute build windows, and the key TTL.
LAKE_TRIGGER = timedelta(seconds=30)
LIVE_TRIGGER = timedelta(seconds=15)
ALLOWED_LATENESS = timedelta(minutes=10)
KEY_TTL = timedelta(seconds=3600)

# An n-day lookback starts at "today minus n", so it covers n + 1 calendar dates.
WEEK_DAYS = 7
TREND_DAYS = 30

# Row limits for the flaky-test leaderboard, standalone and in the dashboard.
LEADERBOARD_ROWS = 20
DASHBOARD_LEADERBOARD_ROWS = 10

# A data folder is a static export, so its jobs run as of each table's snapshot time.
HISTORY_START = date(2026, 2, 2)
TODAY = date(2026, 3, 17)
LAKE_SNAPSHOT_TIME = datetime(2026, 3, 17, 12, tzinfo=timezone.utc)
STORE_SNAPSHOT_TIME = datetime(2026, 3, 18, 10, tzinfo=timezone.utc)
LOG_SNAPSHOT_TIME = datetime(2026, 3, 18, 12, tzinfo=timezone.utc)

# Models train on data before this date and score data from this date onwards.
FIRST_SCORED_DAY = TODAY - timedelta(days=WEEK_DAYS)
