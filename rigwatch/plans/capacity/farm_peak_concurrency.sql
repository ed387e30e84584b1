-- The number under way can only peak at midnight or when a run starts, so those moments are counted out.
WITH runs AS (
    SELECT
        platform, hardware, timestamp - to_milliseconds(round(duration_seconds * 1000)) AS started, timestamp AS ended
    FROM {{lake_events}}
    WHERE event_type IN ('build', 'test_run') AND started < ended
),
days AS (
    SELECT *, unnest(generate_series(started::DATE, ended::DATE, INTERVAL 1 DAY)) AS midnight FROM runs
),
moments AS (
    SELECT DISTINCT platform, hardware, midnight, greatest(started, midnight) AS moment
    FROM days
    WHERE midnight BETWEEN DATE '2026-02-02' AND DATE '2026-03-17'
)
SELECT m.platform, m.hardware, m.midnight::DATE AS run_date, count(*) AS peak_runs, moment AS peak_at
FROM moments m
JOIN days r
    ON r.platform IS NOT DISTINCT FROM m.platform AND r.hardware IS NOT DISTINCT FROM m.hardware
    AND r.midnight = m.midnight AND started <= moment AND moment < ended
GROUP BY m.platform, m.hardware, m.midnight, moment
QUALIFY row_number() OVER (PARTITION BY m.platform, m.hardware, m.midnight ORDER BY peak_runs DESC, moment) = 1
