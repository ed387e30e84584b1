SELECT
    platform,
    row_number() OVER (PARTITION BY platform ORDER BY round(lower_bound, 9) DESC, suite, hardware) AS position,
    suite, hardware, flaky_runs_7d, total_runs_7d, lower_bound
FROM (
    SELECT
        *, flake_rate AS p, total_runs_7d::DOUBLE AS n, 1.96::DOUBLE AS z,
        (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS lower_bound
    FROM {{mart_test_health}}
    WHERE flaky_runs_7d > 0
)
QUALIFY position <= 20
