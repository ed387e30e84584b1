WITH builds AS (
    SELECT *, build_ts = max(build_ts) OVER (PARTITION BY commit_sha, platform, hardware) AS decides
    FROM {{stage_build_events}}
    WHERE commit_sha IS NOT NULL AND build_ts IS NOT NULL
),
devices AS (
    SELECT
        commit_sha, count(*) AS builds, min(build_ts) AS first_ts, max(build_ts) AS last_ts,
        bool_or(decides AND success IS NOT TRUE) AS failed,
        bool_or(decides AND signing_ok IS NOT TRUE) AS lacks_signature
    FROM builds
    GROUP BY commit_sha, platform, hardware
)
SELECT
    commit_sha,
    sum(builds)::BIGINT AS build_count,
    count(*) AS device_count,
    count(*) FILTER (failed) AS failed_devices,
    count(*) FILTER (lacks_signature AND NOT failed) AS unsigned_devices,
    CASE WHEN failed_devices > 0 THEN 'failed' WHEN unsigned_devices > 0 THEN 'unsigned' ELSE 'ready' END AS status,
    min(first_ts) AS first_build_ts,
    max(last_ts) AS last_build_ts
FROM devices
GROUP BY commit_sha
