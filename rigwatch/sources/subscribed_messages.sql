-- The messages of the event topics; body is the payload if that is one JSON object.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at), try(decode(msg_value)) AS text
    FROM fleet_messages
    WHERE regexp_full_match(topic, 'fleet.events.*')
)
