WITH builds AS (FROM {{stage_build_events}} WHERE build_ts IS NOT NULL AND duration_seconds IS NOT NULL)
SELECT
    d.platform,
    d.build_date,
    count(*) AS build_count,
    quantile_cont(duration_seconds, 0.5) AS p50_duration_seconds,
    quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
FROM (SELECT DISTINCT platform, build_date FROM builds) d
JOIN builds b ON b.platform IS NOT DISTINCT FROM d.platform AND b.build_date BETWEEN d.build_date - 7 AND d.build_date
GROUP BY ALL
