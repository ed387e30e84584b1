SELECT
    timestamp::DATE::VARCHAR AS date,
    platform,
    count(*) AS build_count,
    count(*) FILTER (success) / count(*) AS success_rate,
    quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
FROM {{streamed_builds}}
WHERE timestamp::DATE >= DATE '2026-02-16'
GROUP BY ALL
