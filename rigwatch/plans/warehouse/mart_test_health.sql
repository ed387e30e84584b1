SELECT
    suite, platform, hardware,
    count(*) FILTER (flaky) AS flaky_runs_7d,
    count(*) AS total_runs_7d,
    count(*) FILTER (flaky) / count(*) AS flake_rate
FROM {{stage_test_events}}
WHERE test_date >= DATE '2026-03-10'
GROUP BY ALL
