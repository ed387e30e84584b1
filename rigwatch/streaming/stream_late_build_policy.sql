WITH builds AS (
    SELECT
        *,
        (received_at >= TIMESTAMP '2026-03-18 10:30:00')::INTEGER
            + (received_at >= TIMESTAMP '2026-03-18 11:00:00')::INTEGER
            + (received_at >= TIMESTAMP '2026-03-18 11:30:00')::INTEGER AS delivery,
        max(timestamp) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
        coalesce(window_end <= newest_before - INTERVAL 10 MINUTE, false) AS dropped
    FROM {{streamed_builds}}
)
SELECT
    window_end, platform, hardware,
    count(*) FILTER (NOT dropped) AS build_count,
    count(*) FILTER (NOT dropped AND success) AS success_count,
    count(*) FILTER (dropped) AS dropped_count
FROM builds
GROUP BY ALL
