SELECT
    hour_start, platform, hardware, build_count,
    successes / build_count AS success_rate,
    count(*) OVER hours AS active_devices,
    sum(successes) OVER hours / sum(build_count) OVER hours AS fleet_success_rate
FROM (
    SELECT
        date_trunc('hour', build_ts) AS hour_start, platform, hardware,
        count(*) AS build_count, count(*) FILTER (success) AS successes
    FROM {{stage_build_events}} SEMI JOIN device_types USING (platform, hardware)
    WHERE build_ts IS NOT NULL
    GROUP BY ALL
)
WINDOW hours AS (PARTITION BY hour_start)
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY success_rate, build_count DESC, platform, hardware) = 1
