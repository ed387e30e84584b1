WITH times AS (
    SELECT platform, hardware, build_ts AS moment
    FROM {{stage_build_events}} JOIN device_types USING (platform, hardware)
    WHERE build_ts BETWEEN TIMESTAMP '2026-02-02 00:00:00' AND TIMESTAMP '2026-03-17 12:00:00'
    UNION
    SELECT platform, hardware, unnest([TIMESTAMP '2026-02-02 00:00:00', TIMESTAMP '2026-03-17 12:00:00'])
    FROM device_types
)
SELECT
    platform,
    hardware,
    lag(moment) OVER (PARTITION BY platform, hardware ORDER BY moment) AS silent_from,
    moment AS silent_until,
    (epoch_us(moment) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
    moment = TIMESTAMP '2026-03-17 12:00:00' AS ongoing
FROM times
QUALIFY silent_seconds > 3600
