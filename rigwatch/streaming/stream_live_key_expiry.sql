WITH writes AS (
    SELECT *, received_at >= lag(received_at) OVER device + INTERVAL 1 HOUR AS opens
    FROM {{streamed_builds}}
    WINDOW device AS (PARTITION BY platform, hardware ORDER BY received_at)
)
SELECT
    platform,
    hardware,
    min(received_at) AS live_from,
    max(received_at) + INTERVAL 1 HOUR AS expires_at,
    count(*) AS build_count,
    expires_at > TIMESTAMP '2026-03-18 12:00:00' AS still_live
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY platform, hardware ORDER BY received_at) AS life FROM writes)
GROUP BY platform, hardware, life
