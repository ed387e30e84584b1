SELECT
    topic, msg_partition, msg_offset, received_at,
    body ->> 'event_type' AS event_type,
    body ->> 'event_id' AS event_id,
    body ->> 'build_event_id' AS build_event_id,
    CASE
        WHEN json_type(body, 'timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try(make_timestamp((body ->> 'timestamp')::BIGINT * 1000000))
        WHEN regexp_full_match(body ->> 'timestamp', '[\d-]{10}T[\d:]{8}(\.\d{1,6})?(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(try_cast(body ->> 'timestamp' AS TIMESTAMPTZ)))
    END AS timestamp,
    body ->> 'platform' AS platform,
    body ->> 'hardware' AS hardware,
    body ->> 'branch' AS branch,
    body ->> 'commit_sha' AS commit_sha,
    body ->> 'suite' AS suite,
    try_cast((body -> 'duration_seconds')::VARCHAR AS DOUBLE) AS duration_seconds,
    try_cast((body -> 'queue_seconds')::VARCHAR AS DOUBLE) AS queue_seconds,
    CASE WHEN json_type(body, 'success') = 'BOOLEAN' THEN (body ->> 'success') = 'true' END AS success,
    CASE WHEN json_type(body, 'passed') = 'BOOLEAN' THEN (body ->> 'passed') = 'true' END AS passed,
    CASE WHEN json_type(body, 'flaky') = 'BOOLEAN' THEN (body ->> 'flaky') = 'true' END AS flaky,
    CASE WHEN json_type(body, 'signing_ok') = 'BOOLEAN' THEN (body ->> 'signing_ok') = 'true' END AS signing_ok,
    CASE WHEN json_type(body, 'crash_on_test') = 'BOOLEAN' THEN (body ->> 'crash_on_test') = 'true' END AS crash_on_test
FROM {{subscribed_messages}}
