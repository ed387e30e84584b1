WITH events AS MATERIALIZED {{stream_raw_lake}}
SELECT
    b.event_id AS build_event_id, b.timestamp AS build_ts, b.platform, b.hardware, b.branch, b.commit_sha,
    r.event_id AS test_event_id, r.timestamp AS test_ts, r.suite, r.passed, r.flaky
FROM events b
JOIN events r ON r.build_event_id = b.event_id AND r.timestamp BETWEEN b.timestamp AND b.timestamp + INTERVAL 1 HOUR
WHERE b.event_type = 'build' AND r.event_type = 'test_run'
