WITH builds AS (
    FROM {{stage_build_events}}
    WHERE COLUMNS(['build_ts', 'branch', 'platform', 'hardware', 'commit_sha']) IS NOT NULL
),
failed AS (
    SELECT DISTINCT event_id, build_ts, branch, platform, hardware, commit_sha FROM builds WHERE success IS NOT TRUE
),
green AS (
    SELECT branch, platform, hardware, build_ts, min(commit_sha) AS commit_sha FROM builds WHERE success GROUP BY ALL
)
SELECT
    f.*, g.build_ts AS green_ts, g.commit_sha AS green_commit_sha,
    coalesce(g.commit_sha = f.commit_sha, false) AS same_commit
FROM failed f
ASOF LEFT JOIN green g
    ON f.branch = g.branch AND f.platform = g.platform AND f.hardware = g.hardware AND f.build_ts > g.build_ts
