SELECT
    event_id, timestamp AS build_ts, timestamp::DATE AS build_date, platform, hardware, branch, commit_sha,
    duration_seconds, queue_seconds, success, signing_ok
FROM {{lake_events}}
WHERE event_type = 'build'
