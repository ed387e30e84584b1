SELECT
    'fct_build_health' AS mart, build_date, NULL AS suite, platform, NULL AS hardware,
    build_count AS run_count, NULL AS flaky_runs, success_rate AS rate, p95_duration_seconds
FROM {{mart_build_health}}
UNION ALL
SELECT 'fct_test_health', NULL, suite, platform, hardware, total_runs_7d, flaky_runs_7d, flake_rate, NULL
FROM {{mart_test_health}}
