WITH builds AS (
    SELECT
        *,
        count(*) FILTER (success) OVER arrival AS successes_so_far,
        lead(received_at) OVER arrival AS next_received_at,
        row_number() OVER arrival AS place
    FROM {{decode_message_archive}}
    WHERE event_type = 'build'
    WINDOW arrival AS (PARTITION BY platform, hardware ORDER BY received_at, topic, msg_partition, msg_offset)
)
SELECT
    platform,
    hardware,
    row_number() OVER (PARTITION BY platform, hardware ORDER BY successes_so_far) AS alert_number,
    list(received_at ORDER BY place)[3] AS raised_at,
    count(*) AS failed_builds,
    last(next_received_at ORDER BY place) AS cleared_at
FROM builds
WHERE success IS NOT TRUE
GROUP BY platform, hardware, successes_so_far
HAVING count(*) >= 3
