SELECT
    event_id, build_event_id, timestamp AS test_ts, timestamp::DATE AS test_date, platform, hardware, suite,
    duration_seconds, passed, flaky, crash_on_test
FROM {{lake_events}}
WHERE event_type = 'test_run'
