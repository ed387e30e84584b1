WITH events AS (
    SELECT
        *,
        date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
        received_at < TIMESTAMP '2026-03-18 11:00:30' AS before_stop,
        max(if(before_stop AND event_type = 'build', timestamp, NULL)) OVER () - INTERVAL 10 MINUTE AS bound,
        event_type = 'build' AND timestamp IS NOT NULL
            AND (before_stop OR bound IS NULL OR window_end > bound) AS counted
    FROM {{decode_message_archive}}
)
SELECT
    window_end, platform, hardware,
    count(*) FILTER (before_stop) AS rows_before_stop,
    count(*) AS lake_rows,
    count(*) FILTER (counted) AS build_count,
    count(*) FILTER (counted AND success) AS success_count
FROM events
GROUP BY ALL
