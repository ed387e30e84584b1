SELECT
    platform, hardware, build_count, failed_count,
    failed_count / build_count AS failure_rate,
    other_failed / nullif(other_builds, 0) AS rest_failure_rate,
    (failure_rate - rest_failure_rate)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / build_count + 1 / nullif(other_builds, 0))), 0) AS z_score,
    coalesce(round(z_score, 9) >= 3, false) AS unhealthy
FROM (
    SELECT
        platform,
        hardware,
        count(*) AS build_count,
        count(*) FILTER (success IS NOT TRUE) AS failed_count,
        sum(build_count) OVER () - build_count AS other_builds,
        sum(failed_count) OVER () - failed_count AS other_failed,
        sum(failed_count) OVER () / sum(build_count) OVER () AS pooled
    FROM {{stage_build_events}}
    GROUP BY platform, hardware
)
