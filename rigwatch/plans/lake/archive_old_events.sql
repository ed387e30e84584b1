SELECT
    timestamp::DATE AS event_date,
    event_type,
    count(*) FILTER (came_first AND timestamp < DATE '2026-03-10') AS archived_first,
    count(*) FILTER (timestamp < DATE '2026-03-11') AS archive_rows,
    count(*) - archive_rows AS lake_rows,
    min(timestamp) AS first_ts,
    max(timestamp) AS last_ts
FROM (SELECT *, true AS came_first FROM {{lake_events}} UNION ALL SELECT *, false FROM {{new_events}})
GROUP BY event_date, event_type
