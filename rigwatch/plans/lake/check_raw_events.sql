WITH builds AS {{stage_build_events}},
judged AS (
    SELECT
        *,
        EXISTS (FROM device_types d WHERE d.platform = e.platform AND d.hardware = e.hardware) AS listed,
        EXISTS (FROM builds b WHERE b.event_id = e.build_event_id) AS has_build,
        EXISTS (
            FROM builds b
            WHERE b.event_id = e.build_event_id
                AND b.platform IS NOT DISTINCT FROM e.platform
                AND b.hardware IS NOT DISTINCT FROM e.hardware
        ) AS has_build_here
    FROM {{lake_events}} e
),
counts AS (
    SELECT
        count(*) FILTER (event_id IS NULL) AS id_missing,
        count(event_id) - count(DISTINCT event_id) AS id_repeated,
        count(*) FILTER (event_type IS NULL OR event_type NOT IN ('build', 'test_run')) AS type_unknown,
        count(*) FILTER (timestamp IS NULL) AS time_missing,
        count(*) FILTER (timestamp > TIMESTAMP '2026-03-17 12:00:00') AS time_future,
        count(*) FILTER (NOT listed) AS device_unlisted,
        count(*) FILTER (duration_seconds < 0 OR queue_seconds < 0) AS seconds_negative,
        count(*) FILTER (event_type = 'build' AND success IS NULL OR event_type = 'test_run' AND passed IS NULL)
            AS outcome_missing,
        count(*) FILTER (event_type = 'test_run' AND NOT has_build) AS build_unknown,
        count(*) FILTER (event_type = 'test_run' AND has_build AND NOT has_build_here) AS device_mismatch
    FROM judged
)
SELECT *, failed_rows = 0 AS ok FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failed_rows)
