SELECT
    *,
    CASE
        WHEN round(success_rate, 9) >= 0.95 THEN 'good'
        WHEN round(success_rate, 9) >= 0.85 THEN 'warn'
        ELSE 'bad'
    END AS band,
    round(success_rate::DECIMAL(30, 9) * 100, 1) || '%' AS rate_label,
    round(avg_duration_seconds::DECIMAL(30, 9)) || 's' AS duration_label
FROM (
    SELECT
        coalesce(sum(build_count), 0)::BIGINT AS total_builds,
        if(sum(build_count) > 0, sum(build_count * success_rate) / sum(build_count), 0) AS success_rate,
        coalesce(avg(avg_duration_seconds), 0) AS avg_duration_seconds,
        count(*) AS active_combos,
        count(DISTINCT platform) AS platform_count
    FROM {{serve_live_build_health}}
)
