SELECT
    row_number() OVER (ORDER BY flake_rate DESC, suite, platform, hardware) AS position,
    *,
    flaky_runs_7d || ' / ' || total_runs_7d AS runs_label,
    round((100 * flake_rate)::DECIMAL(18, 10), 1) || '%' AS rate_label,
    least(100 * flake_rate, 100) AS bar_percent
FROM {{mart_test_health}}
QUALIFY position <= 20
