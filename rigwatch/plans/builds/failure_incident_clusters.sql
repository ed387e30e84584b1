WITH RECURSIVE failures AS (
    FROM {{stage_build_events}} WHERE NOT success AND event_id IS NOT NULL AND build_ts IS NOT NULL
),
links AS (
    SELECT a.event_id AS one, b.event_id AS other
    FROM failures a JOIN failures b USING (commit_sha)
    WHERE abs(epoch_us(a.build_ts) - epoch_us(b.build_ts)) <= 300000000
    UNION
    SELECT a.event_id, b.event_id
    FROM failures a JOIN failures b USING (platform, hardware)
    WHERE abs(epoch_us(a.build_ts) - epoch_us(b.build_ts)) <= 300000000
),
reach AS (
    SELECT event_id, event_id AS reached FROM failures
    UNION
    SELECT event_id, other FROM reach JOIN links ON one = reached
)
SELECT DISTINCT
    event_id,
    incident_id,
    count(DISTINCT event_id) OVER incident AS incident_builds,
    min(build_ts) OVER incident AS started_at,
    max(build_ts) OVER incident AS ended_at
FROM failures JOIN (SELECT event_id, min(reached) AS incident_id FROM reach GROUP BY ALL) USING (event_id)
WINDOW incident AS (PARTITION BY incident_id)
