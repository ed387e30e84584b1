SELECT
    timestamp::DATE AS event_date, event_type, platform,
    count(*) AS row_count,
    count(DISTINCT event_id) AS event_ids,
    min(timestamp) AS first_ts,
    max(timestamp) AS last_ts
FROM {{stream_raw_lake}}
GROUP BY ALL
