WITH builds AS (FROM {{stage_build_events}} WHERE build_ts IS NOT NULL AND platform IS NOT NULL),
changes AS (
    SELECT platform, commit_sha, min(build_ts) AS changed_at
    FROM builds
    WHERE branch = 'trunk' AND commit_sha IS NOT NULL
    GROUP BY ALL
)
SELECT
    c.platform, c.commit_sha, changed_at,
    count(queue_seconds) FILTER (build_ts < changed_at) AS builds_before,
    count(queue_seconds) FILTER (build_ts >= changed_at) AS builds_after,
    avg(queue_seconds) FILTER (build_ts < changed_at) AS avg_queue_before,
    avg(queue_seconds) FILTER (build_ts >= changed_at) AS avg_queue_after,
    if(avg_queue_before >= 0.001, avg_queue_after / avg_queue_before, NULL) AS queue_ratio
FROM changes c
LEFT JOIN builds b
    ON b.platform = c.platform
    AND build_ts >= changed_at - INTERVAL 24 HOUR AND build_ts < changed_at + INTERVAL 24 HOUR
GROUP BY c.platform, c.commit_sha, changed_at
