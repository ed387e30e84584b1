SELECT
    grouping(build_date, platform, hardware)::INTEGER AS rollup_level,
    build_date, platform, hardware,
    count(*) AS build_count,
    count(DISTINCT commit_sha) AS commit_count,
    count(*) FILTER (success) / count(*) AS success_rate,
    count(*) FILTER (success AND signing_ok IS NOT TRUE) / nullif(count(*) FILTER (success), 0) AS unsigned_rate,
    quantile_cont(duration_seconds, 0.95) AS p95_duration_seconds
FROM {{stage_build_events}}
GROUP BY CUBE (build_date, platform, hardware)
HAVING count(*) > 0
