SELECT
    topic,
    count(*) AS message_count,
    quantile_cont(lag, 0.5) AS p50_lag_seconds,
    quantile_cont(lag, 0.95) AS p95_lag_seconds,
    count(*) FILTER (lag < 0) AS ahead_count,
    count(*) FILTER (lag > 600) AS late_count,
    count(*) FILTER (timestamp < newest) AS out_of_order_count,
    count(*) FILTER (timestamp < newest - INTERVAL 600 SECOND) AS far_behind_count
FROM (
    SELECT
        *,
        (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS lag,
        max(timestamp) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS newest
    FROM {{decode_message_archive}}
    WHERE timestamp IS NOT NULL
)
GROUP BY topic
