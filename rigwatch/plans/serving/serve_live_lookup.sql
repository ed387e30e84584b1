SELECT platform, hardware, CASE WHEN store_key IS NULL THEN 404 ELSE 200 END AS status, found.* EXCLUDE (store_key)
FROM (SELECT DISTINCT * FROM device_types)
LEFT JOIN (
    SELECT
        store_key,
        coalesce(window_end, '') AS window_end,
        coalesce(build_count, 0) AS build_count,
        coalesce(success_rate, 0) AS success_rate,
        coalesce(avg_duration_seconds, 0) AS avg_duration_seconds
    FROM {{stored_hashes}}
    WHERE written_at > TIMESTAMP '2026-03-18 09:00:00' AND entry_count > 0
) found ON store_key = 'live:build_health:' || platform || ':' || hardware
