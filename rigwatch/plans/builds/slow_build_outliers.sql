WITH centred AS (
    SELECT
        event_id, build_ts, platform, hardware, duration_seconds,
        median(duration_seconds) OVER (PARTITION BY platform, hardware) AS median_seconds
    FROM {{stage_build_events}}
    WHERE duration_seconds > 0
)
SELECT
    *,
    median(abs(duration_seconds - median_seconds)) OVER (PARTITION BY platform, hardware) AS mad_seconds,
    0.6745 * (duration_seconds - median_seconds) / nullif(mad_seconds, 0) AS score
FROM centred
QUALIFY score > 3.5
