SELECT
    test_date, suite, platform,
    count(*) AS run_count,
    count(*) FILTER (passed) / count(*) AS pass_rate,
    count(*) FILTER (flaky) / count(*) AS flake_rate,
    count(*) FILTER (crash_on_test) / count(*) AS crash_rate,
    quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
FROM {{stage_test_events}}
GROUP BY ALL
