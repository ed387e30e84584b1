SELECT
    summary_level, platform, active_combos, total_builds,
    successes / greatest(total_builds, 1) AS success_rate,
    avg_duration_seconds,
    CASE WHEN success_rate >= 0.95 THEN 'good' WHEN success_rate >= 0.85 THEN 'warn' ELSE 'bad' END AS band
FROM (
    SELECT
        if(grouping(platform) = 1, 'fleet', 'platform') AS summary_level,
        platform,
        count(*) AS active_combos,
        coalesce(sum(build_count), 0)::BIGINT AS total_builds,
        coalesce(sum(success_count), 0) AS successes,
        coalesce(avg(coalesce(avg_duration_seconds, 0)), 0) AS avg_duration_seconds
    FROM {{newest_device_minutes}}
    WHERE window_end > TIMESTAMP '2026-03-18 11:00:00'
    GROUP BY ROLLUP (platform)
)
