WITH runs AS (
    SELECT *, timestamp - to_milliseconds(round(duration_seconds * 1000)) AS run_start
    FROM {{lake_events}}
    WHERE event_type IN ('build', 'test_run') AND timestamp IS NOT NULL AND duration_seconds > 0
),
spans AS (
    SELECT platform, hardware, event_type AS activity, run_start AS started, timestamp AS ended FROM runs
    UNION ALL
    SELECT platform, hardware, 'waiting', run_start - to_milliseconds(round(queue_seconds * 1000)), run_start
    FROM runs
    WHERE event_type = 'build' AND queue_seconds > 0
),
pieces AS (
    SELECT *, epoch_us(least(ended, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(started, hour_start)) AS micros
    FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', started), ended, INTERVAL 1 HOUR)) AS hour_start
        FROM spans
    )
)
SELECT
    platform, hardware, hour_start,
    coalesce(sum(micros) FILTER (activity = 'build'), 0) / 1e6 AS build_seconds,
    coalesce(sum(micros) FILTER (activity = 'test_run'), 0) / 1e6 AS test_seconds,
    coalesce(sum(micros) FILTER (activity = 'waiting'), 0) / 1e6 AS waiting_seconds
FROM pieces
WHERE micros > 0 AND hour_start::DATE BETWEEN DATE '2026-02-02' AND DATE '2026-03-17'
GROUP BY ALL
