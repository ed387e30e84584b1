SELECT * EXCLUDE (sent), (sum(sent) OVER id)::BIGINT AS copies, count(*) OVER id AS versions
FROM (SELECT *, count(*) AS sent FROM {{lake_events}} WHERE event_id IS NOT NULL GROUP BY ALL)
WINDOW id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY
        timestamp DESC, event_type DESC, build_event_id DESC, platform DESC, hardware DESC, branch DESC,
        commit_sha DESC, suite DESC, duration_seconds DESC, queue_seconds DESC, success DESC, passed DESC,
        flaky DESC, signing_ok DESC, crash_on_test DESC
) = 1
