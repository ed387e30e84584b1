SELECT
    build_date,
    platform,
    count(*) AS build_count,
    count(*) FILTER (success) / count(*) AS success_rate,
    quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
FROM {{stage_build_events}}
GROUP BY ALL
