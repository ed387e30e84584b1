SELECT
    row_number() OVER (ORDER BY success_rate, platform, hardware) AS position,
    * EXCLUDE (window_end),
    CASE
        WHEN round(success_rate, 9) >= 0.95 THEN 'good'
        WHEN round(success_rate, 9) >= 0.85 THEN 'warn'
        ELSE 'bad'
    END AS band,
    round(success_rate::DECIMAL(30, 9) * 100, 1) || '%' AS rate_label,
    round(avg_duration_seconds::DECIMAL(30, 9)) || 's' AS duration_label
FROM {{serve_live_build_health}}
