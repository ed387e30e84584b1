SELECT
    suite, platform, hardware,
    count(*) FILTER (is_recent) AS recent_runs,
    count(*) FILTER (NOT is_recent) AS earlier_runs,
    count(*) FILTER (is_recent AND flaky) / nullif(recent_runs, 0) AS recent_rate,
    count(*) FILTER (NOT is_recent AND flaky) / nullif(earlier_runs, 0) AS earlier_rate,
    CASE
        WHEN earlier_runs = 0 THEN 'new'
        WHEN recent_runs = 0 THEN 'gone'
        WHEN recent_rate > earlier_rate THEN 'up'
        WHEN recent_rate < earlier_rate THEN 'down'
        ELSE 'flat'
    END AS movement
FROM (SELECT *, test_date >= DATE '2026-03-10' AS is_recent FROM {{stage_test_events}})
WHERE test_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-17'
GROUP BY suite, platform, hardware
