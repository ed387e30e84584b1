SELECT * EXCLUDE (topic, msg_partition, msg_offset, received_at) FROM {{decode_message_archive}}
