SELECT * EXCLUDE (topic, msg_partition, msg_offset, received_at), received_at
FROM {{decode_message_archive}}
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, topic, msg_partition, msg_offset) = 1
