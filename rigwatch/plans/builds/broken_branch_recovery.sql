WITH instants AS (
    SELECT branch, platform, hardware, build_ts, count(*) FILTER (success IS NOT TRUE) AS failures
    FROM {{stage_build_events}}
    WHERE build_ts IS NOT NULL AND branch IS NOT NULL AND platform IS NOT NULL AND hardware IS NOT NULL
    GROUP BY ALL
),
ordered AS (
    SELECT *, count(*) FILTER (failures = 0) OVER lane AS greens_so_far, lead(build_ts) OVER lane AS next_ts
    FROM instants
    WINDOW lane AS (PARTITION BY branch, platform, hardware ORDER BY build_ts)
)
SELECT
    branch, platform, hardware,
    min(build_ts) AS broken_at,
    max(build_ts) AS last_failure_at,
    sum(failures)::BIGINT AS failed_builds,
    last(next_ts ORDER BY build_ts) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(broken_at)) / 1e6 AS recovery_seconds
FROM ordered
WHERE failures > 0
GROUP BY branch, platform, hardware, greens_so_far
