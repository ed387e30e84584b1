SELECT
    row_number() OVER (ORDER BY build_date, platform) AS position,
    build_date::VARCHAR AS date, platform, build_count, success_rate, p95_duration_seconds
FROM {{mart_build_health}}
WHERE build_date >= DATE '2026-02-15'
