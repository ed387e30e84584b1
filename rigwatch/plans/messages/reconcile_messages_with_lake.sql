WITH sent AS (SELECT * EXCLUDE (topic, msg_partition, msg_offset, received_at) FROM {{decode_message_archive}}),
lake AS {{lake_events}},
unmatched AS (FROM sent EXCEPT FROM lake)
SELECT
    event_id,
    message_count,
    coalesce(lake_rows, 0) AS lake_rows,
    CASE
        WHEN stored.lake_rows IS NULL THEN 'missing'
        WHEN event_id IN (SELECT event_id FROM unmatched) THEN 'differs'
        ELSE 'same'
    END AS status
FROM (SELECT event_id, count(*) AS message_count FROM sent WHERE event_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT event_id, count(*) AS lake_rows FROM lake GROUP BY ALL) stored USING (event_id)
