SELECT
    split_part(store_key, ':', 3) AS platform,
    split_part(store_key, ':', 4) AS hardware,
    coalesce(window_end, '') AS window_end,
    coalesce(build_count, 0) AS build_count,
    coalesce(success_rate, 0) AS success_rate,
    coalesce(avg_duration_seconds, 0) AS avg_duration_seconds
FROM {{stored_hashes}}
WHERE written_at > TIMESTAMP '2026-03-18 09:00:00' AND entry_count > 0 AND len(string_split(store_key, ':')) = 4
