WITH hours AS (
    SELECT
        platform, hardware, date_trunc('hour', build_ts) AS hour_start,
        count(*) AS builds,
        count(*) FILTER (success) AS successes,
        CASE
            WHEN successes * 100 >= builds * 95 THEN 'good'
            WHEN successes * 100 >= builds * 85 THEN 'warn'
            ELSE 'bad'
        END AS band
    FROM {{stage_build_events}}
    WHERE build_ts IS NOT NULL
    GROUP BY platform, hardware, hour_start
),
marked AS (
    SELECT *, (lag(band) OVER device = band AND lag(hour_start) OVER device = hour_start - INTERVAL 1 HOUR) AS continues
    FROM hours
    WINDOW device AS (PARTITION BY platform, hardware ORDER BY hour_start)
)
SELECT
    platform, hardware, episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end, band,
    sum(builds)::BIGINT AS build_count, sum(successes) / sum(builds) AS success_rate
FROM (
    SELECT
        *,
        max(if(continues, NULL, hour_start)) OVER (PARTITION BY platform, hardware ORDER BY hour_start) AS episode_start
    FROM marked
)
GROUP BY ALL
