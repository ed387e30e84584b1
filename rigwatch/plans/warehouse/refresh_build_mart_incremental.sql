SELECT
    timestamp::DATE AS build_date,
    platform,
    count(*) AS build_count,
    count(*) FILTER (success) / count(*) AS success_rate,
    quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds,
    bool_or(bool_or(landed)) OVER (PARTITION BY timestamp::DATE) AS rewritten
FROM (SELECT *, false AS landed FROM {{lake_events}} UNION ALL SELECT *, true FROM {{new_events}})
WHERE event_type = 'build'
GROUP BY timestamp::DATE, platform
