WITH new_mart AS (
    SELECT suite, platform, hardware, count(*) FILTER (flaky) AS flaky_runs_7d, count(*) AS total_runs_7d
    FROM (FROM {{lake_events}} UNION ALL FROM {{new_events}})
    WHERE event_type = 'test_run' AND timestamp::DATE >= DATE '2026-03-11'
    GROUP BY ALL
)
SELECT
    coalesce(n.suite, o.suite) AS suite,
    coalesce(n.platform, o.platform) AS platform,
    coalesce(n.hardware, o.hardware) AS hardware,
    n.flaky_runs_7d,
    n.total_runs_7d,
    n.flaky_runs_7d / n.total_runs_7d AS flake_rate,
    CASE
        WHEN o.total_runs_7d IS NULL THEN 'added'
        WHEN n.total_runs_7d IS NULL THEN 'removed'
        WHEN n.total_runs_7d = o.total_runs_7d AND n.flaky_runs_7d = o.flaky_runs_7d THEN 'same'
        ELSE 'changed'
    END AS change_kind
FROM new_mart n
FULL JOIN {{mart_test_health}} o
    ON n.suite IS NOT DISTINCT FROM o.suite
    AND n.platform IS NOT DISTINCT FROM o.platform
    AND n.hardware IS NOT DISTINCT FROM o.hardware
