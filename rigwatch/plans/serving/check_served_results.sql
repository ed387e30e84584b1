WITH live AS (
    SELECT
        platform, hardware, date_trunc('minute', build_ts) AS window_end, count(*) AS build_count,
        count(*) FILTER (success) / count(*) AS success_rate, avg(duration_seconds) AS avg_duration_seconds
    FROM {{stage_build_events}}
    WHERE build_ts IS NOT NULL
    GROUP BY platform, hardware, window_end
    QUALIFY window_end = max(window_end) OVER (PARTITION BY platform, hardware)
),
null_counts AS (
    SELECT 'live_build_health' AS result_name, count(*) AS checked_rows, count(*) - count(COLUMNS(*)) AS '\0'
    FROM live
    UNION ALL BY NAME
    SELECT 'flaky_test' AS result_name, count(*) AS checked_rows, count(*) - count(COLUMNS(*)) AS '\0'
    FROM {{mart_test_health}}
    UNION ALL BY NAME
    SELECT 'platform_trend' AS result_name, count(*) AS checked_rows, count(*) - count(COLUMNS(*)) AS '\0'
    FROM (SELECT date, platform, build_count, success_rate FROM {{serve_platform_trends}})
)
SELECT result_name, column_name, checked_rows, null_rows, null_rows = 0 AS ok
FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (result_name, checked_rows)) INTO NAME column_name VALUE null_rows)
