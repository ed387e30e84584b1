SELECT
    window_end - INTERVAL 1 MINUTE AS window_start, window_end, platform, hardware,
    count(*) AS build_count,
    count(*) FILTER (success) AS success_count,
    count(*) FILTER (success) / count(*) AS success_rate,
    avg(duration_seconds) AS avg_duration_seconds
FROM {{streamed_builds}}
GROUP BY ALL
