SELECT
    store_key, strftime(minute_end, '%Y-%m-%d %H:%M:%S') AS window_end, build_count, success_rate,
    avg_duration_seconds, minute_end + INTERVAL 1 HOUR AS expires_at
FROM (
    SELECT
        'live:build_health:' || coalesce(platform, 'None') || ':' || coalesce(hardware, 'None') AS store_key,
        date_trunc('minute', build_ts) + INTERVAL 1 MINUTE AS minute_end,
        count(*) AS build_count,
        count(*) FILTER (success) / count(*) AS success_rate,
        coalesce(avg(duration_seconds), 0) AS avg_duration_seconds
    FROM {{stage_build_events}}
    WHERE build_ts < TIMESTAMP '2026-03-17 12:00:00'
    GROUP BY ALL
)
QUALIFY minute_end = max(minute_end) OVER (PARTITION BY store_key) AND expires_at > TIMESTAMP '2026-03-17 12:00:00'
