WITH builds AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY branch ORDER BY timestamp) + INTERVAL 10 MINUTE AS opens
    FROM {{streamed_builds}}
    WHERE branch IS NOT NULL
)
SELECT
    branch,
    min(timestamp) AS first_build_ts,
    max(timestamp) AS last_build_ts,
    count(*) AS build_count,
    count(*) FILTER (success IS NOT TRUE) AS failed_builds,
    count(DISTINCT commit_sha) AS commit_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY branch ORDER BY timestamp) AS session FROM builds)
GROUP BY branch, session
