SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY flake_rate DESC, suite, platform, hardware) AS position
FROM (
    SELECT
        as_of, suite, platform, hardware,
        count(*) FILTER (flaky) AS flaky_runs_7d,
        count(*) AS total_runs_7d,
        count(*) FILTER (flaky) / count(*) AS flake_rate
    FROM (SELECT unnest(generate_series(DATE '2026-02-02', DATE '2026-03-17', INTERVAL 1 DAY))::DATE AS as_of)
    JOIN {{stage_test_events}} ON test_date BETWEEN as_of - 7 AND as_of
    GROUP BY ALL
)
