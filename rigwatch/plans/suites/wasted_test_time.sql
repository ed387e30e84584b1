SELECT
    row_number() OVER ranking AS position,
    *,
    sum(wasted_seconds) OVER ranking / sum(wasted_seconds) OVER () AS cumulative_share
FROM (
    SELECT
        suite, platform, hardware,
        count(*) FILTER (flaky OR crash_on_test) AS wasted_runs,
        sum(duration_seconds) FILTER (flaky OR crash_on_test) AS wasted_seconds,
        sum(duration_seconds) AS total_seconds
    FROM {{stage_test_events}}
    WHERE duration_seconds > 0
    GROUP BY ALL
    HAVING wasted_runs > 0
)
WINDOW ranking AS (ORDER BY round(wasted_seconds, 2) DESC, suite, platform, hardware)
