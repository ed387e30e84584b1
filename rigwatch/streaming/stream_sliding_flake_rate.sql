SELECT
    time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(5 * steps_back) AS window_start, suite, platform,
    count(*) AS total_runs,
    count(*) FILTER (flaky) AS flaky_runs,
    count(*) FILTER (flaky) / count(*) AS flake_rate
FROM {{stream_raw_lake}}, range(6) windows(steps_back)
WHERE event_type = 'test_run' AND timestamp IS NOT NULL
GROUP BY ALL
