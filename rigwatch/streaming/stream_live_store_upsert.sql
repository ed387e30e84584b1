WITH stored AS (SELECT * EXCLUDE (written_at, entry_count) FROM {{stored_hashes}}),
offers AS (
    SELECT
        'live:build_health:' || coalesce(platform, 'None') || ':' || coalesce(hardware, 'None') AS store_key,
        strftime(b.window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
        count(*) AS build_count,
        count(*) FILTER (success) / count(*) AS success_rate,
        avg(duration_seconds) AS avg_duration_seconds
    FROM {{streamed_builds}} b
    GROUP BY store_key, b.window_end
    QUALIFY b.window_end = max(b.window_end) OVER (PARTITION BY store_key)
),
winners AS (
    SELECT o.*, if(s.store_key IS NULL, 'inserted', 'replaced') AS action
    FROM offers o LEFT JOIN stored s ON s.store_key = o.store_key
    WHERE (s.window_end > o.window_end OR s.window_end = o.window_end AND s.build_count > o.build_count) IS NOT TRUE
)
FROM winners
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN winners USING (store_key)
