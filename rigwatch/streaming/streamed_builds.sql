-- The timestamped builds of the message log, each with the end of its minute.
SELECT *, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end
FROM {{decode_message_archive}}
WHERE event_type = 'build' AND timestamp IS NOT NULL
