WITH days AS (
    SELECT
        platform, build_date, count(*) AS build_count, avg(queue_seconds) AS avg_queue_seconds,
        quantile_cont(queue_seconds, 0.95) AS p95_queue_seconds
    FROM {{stage_build_events}}
    WHERE build_ts IS NOT NULL AND queue_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    max(e.avg_queue_seconds) FILTER (e.build_date = d.build_date - 1) AS previous_day_avg,
    if(count(*) > 1, regr_slope(e.avg_queue_seconds, e.build_date - d.build_date), NULL) AS slope_7d
FROM days d
JOIN days e ON e.platform IS NOT DISTINCT FROM d.platform AND e.build_date BETWEEN d.build_date - 7 AND d.build_date
GROUP BY ALL
