SELECT
    suite, platform, hardware,
    count(*) FILTER (is_recent) AS recent_runs,
    count(*) FILTER (NOT is_recent) AS earlier_runs,
    median(duration_seconds) FILTER (is_recent) AS recent_median,
    median(duration_seconds) FILTER (NOT is_recent) AS earlier_median,
    recent_median / earlier_median AS slowdown,
    round(slowdown, 9) >= 1.2 AS regressed
FROM (SELECT *, test_date >= DATE '2026-03-10' AS is_recent FROM {{stage_test_events}})
WHERE passed AND duration_seconds > 0 AND test_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-17'
GROUP BY suite, platform, hardware
HAVING recent_runs >= 3 AND earlier_runs >= 3
