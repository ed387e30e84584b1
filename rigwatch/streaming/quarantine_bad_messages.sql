SELECT
    topic, msg_partition, msg_offset, event_id,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN coalesce(event_type, event_id, build_event_id, platform, hardware, branch, commit_sha, suite) IS NULL
            AND timestamp IS NULL
            AND coalesce(duration_seconds, queue_seconds) IS NULL
            AND coalesce(success, passed, flaky, signing_ok, crash_on_test) IS NULL THEN 'unreadable'
        WHEN event_type IS NULL OR event_type NOT IN ('build', 'test_run') THEN 'unknown_type'
        WHEN event_id IS NULL THEN 'missing_id'
        WHEN timestamp IS NULL THEN 'bad_timestamp'
        WHEN platform IS NULL OR platform = '' OR hardware IS NULL OR hardware = '' THEN 'missing_device'
        WHEN event_type = 'build' AND success IS NULL THEN 'missing_outcome'
        WHEN event_type = 'test_run' AND passed IS NULL THEN 'missing_outcome'
        WHEN topic <> 'fleet.events.' || lower(platform) THEN 'wrong_topic'
    END AS reason,
    coalesce(octet_length(msg_value), 0) AS value_bytes
FROM {{decode_message_archive}} JOIN fleet_messages USING (topic, msg_partition, msg_offset)
WHERE reason IS NOT NULL
