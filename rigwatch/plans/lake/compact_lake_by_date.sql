-- One file per date holds as long as no date outgrows the target file size.
SELECT
    timestamp::DATE AS event_date,
    count(*) AS row_count,
    count(*) FILTER (event_type = 'build') AS build_rows,
    count(*) FILTER (event_type = 'test_run') AS test_rows,
    min(timestamp) AS first_ts,
    max(timestamp) AS last_ts,
    1::BIGINT AS file_count
FROM (FROM {{lake_events}} UNION ALL FROM {{new_events}})
GROUP BY event_date
