WITH fields AS (
    SELECT
        received_at,
        field.key AS field_name,
        CASE
            WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
        END AS json_type
    FROM {{subscribed_messages}}, json_each(body) field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY topic, msg_partition, msg_offset, field.key)
),
declared AS (
    SELECT
        column_name AS field_name,
        CASE column_type WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS fitting_type
    FROM (DESCRIBE SELECT * FROM fleet_events)
)
SELECT
    field_name,
    json_type,
    count(*) AS message_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    CASE
        WHEN fitting_type IS NULL THEN 'unknown'
        WHEN json_type IN ('null', fitting_type) THEN 'expected'
        ELSE 'mistyped'
    END AS status
FROM fields LEFT JOIN declared USING (field_name)
GROUP BY ALL
