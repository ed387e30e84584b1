SELECT
    row_number() OVER (ORDER BY round(success_rate, 9), platform) AS position,
    *,
    CASE
        WHEN round(success_rate, 9) >= 0.95 THEN 'good'
        WHEN round(success_rate, 9) >= 0.85 THEN 'warn'
        ELSE 'bad'
    END AS band
FROM (
    SELECT
        platform,
        sum(build_count)::BIGINT AS build_count,
        if(sum(build_count) > 0, sum(build_count * success_rate) / sum(build_count), 0) AS success_rate
    FROM {{serve_live_build_health}}
    GROUP BY platform
)
