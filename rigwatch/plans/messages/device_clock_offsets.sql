SELECT
    platform,
    hardware,
    count(*) AS message_count,
    median(lead) AS median_lead_seconds,
    max(lead) AS max_lead_seconds,
    count(*) FILTER (lead > 0) AS ahead_count,
    count(*) FILTER (event_type = 'build' AND lead > 600) AS blinding_builds
FROM (SELECT *, (epoch_us(timestamp) - epoch_us(received_at)) / 1e6 AS lead FROM {{decode_message_archive}})
WHERE timestamp IS NOT NULL
GROUP BY ALL
