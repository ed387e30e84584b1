SELECT
    live.platform, live.hardware, strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
    build_count, success_rate, avg_duration_seconds, lake_rows
FROM {{newest_device_minutes}} live
JOIN (SELECT platform, hardware, count(*) AS lake_rows FROM {{stream_raw_lake}} GROUP BY ALL) lake
    ON live.platform IS NOT DISTINCT FROM lake.platform AND live.hardware IS NOT DISTINCT FROM lake.hardware
