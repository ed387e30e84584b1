SELECT
    timestamp::DATE AS event_date,
    event_type,
    count(*) FILTER (NOT landed) AS rows_before,
    count(*) FILTER (landed) AS rows_added,
    count(*) AS rows_after
FROM (SELECT *, false AS landed FROM {{lake_events}} UNION ALL SELECT *, true FROM {{new_events}})
GROUP BY ALL
