WITH events AS MATERIALIZED {{stream_raw_lake}}
SELECT DISTINCT
    event_id, timestamp AS build_ts, platform, hardware, commit_sha, timestamp + INTERVAL 30 MINUTE AS deadline
FROM events b
WHERE event_type = 'build' AND success AND event_id IS NOT NULL AND timestamp < TIMESTAMP '2026-03-18 11:20:00'
    AND NOT EXISTS (
        FROM events r
        WHERE r.event_type = 'test_run' AND r.build_event_id = b.event_id
            AND r.timestamp BETWEEN b.timestamp AND b.timestamp + INTERVAL 30 MINUTE
    )
