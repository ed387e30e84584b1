SELECT
    b.*,
    count(build_event_id) AS test_runs,
    count(DISTINCT suite) AS suite_count,
    count(*) FILTER (NOT passed) AS failed_runs,
    count(*) FILTER (flaky) AS flaky_runs,
    count(*) FILTER (crash_on_test) AS crashed_runs,
    sum(duration_seconds) AS test_seconds,
    max(test_ts) AS last_test_ts
FROM (
    SELECT event_id, min(build_ts) AS build_ts, bool_or(success IS TRUE) AS build_succeeded
    FROM {{stage_build_events}}
    WHERE event_id IS NOT NULL
    GROUP BY event_id
) b
LEFT JOIN {{stage_test_events}} r ON r.build_event_id = b.event_id
GROUP BY ALL
