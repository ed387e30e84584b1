SELECT
    topic,
    msg_partition,
    lag(msg_offset) OVER log + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER log - 1 AS missing_count,
    lag(received_at) OVER log AS received_before,
    received_at AS received_after
FROM {{subscribed_messages}}
WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
