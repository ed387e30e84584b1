WITH builds AS (
    SELECT *, greatest(queue_seconds, 0) + greatest(duration_seconds, 0) AS build_seconds
    FROM {{stage_build_events}}
    WHERE success AND event_id IS NOT NULL AND build_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY build_ts, platform NULLS FIRST, build_seconds) = 1
),
waits AS (
    SELECT
        *,
        (SELECT min(test_ts) FROM {{stage_test_events}} r WHERE r.build_event_id = b.event_id) AS result_ts
    FROM builds b
)
SELECT
    build_date,
    platform,
    count(*) AS successful_builds,
    count(feedback) AS timed_builds,
    quantile_cont(feedback, 0.5) AS p50_feedback_seconds,
    quantile_cont(feedback, 0.95) AS p95_feedback_seconds
FROM (
    SELECT *, if(result_ts >= build_ts, build_seconds + epoch(result_ts - build_ts), NULL) AS feedback FROM waits
)
GROUP BY ALL
