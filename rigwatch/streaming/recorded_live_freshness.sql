WITH attempts AS (
    SELECT
        topic, msg_partition, msg_offset, too_late IS TRUE AS left_out,
        make_timestamp(epoch_us(picked_up_at)) AS picked_up, make_timestamp(epoch_us(visible_at)) AS visible
    FROM live_receipts
    WHERE visible <= TIMESTAMP '2026-03-18 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset ORDER BY left_out, visible, picked_up) = 1
), fates AS (
    SELECT
        topic, received_at, picked_up, visible, visible > TIMESTAMP '2026-03-18 11:55:00' AS is_recent,
        CASE
            WHEN NOT left_out THEN 'shown'
            WHEN left_out THEN 'too_late'
            WHEN msg_offset < max(msg_offset) FILTER (visible IS NOT NULL) OVER (PARTITION BY topic, msg_partition)
                THEN 'missed'
            ELSE 'waiting'
        END AS fate
    FROM {{decode_message_archive}}
    LEFT JOIN attempts USING (topic, msg_partition, msg_offset)
    WHERE event_type = 'build' AND timestamp IS NOT NULL AND received_at <= TIMESTAMP '2026-03-18 12:00:00'
)
SELECT
    if(grouping(topic) = 1, 'view', 'topic') AS scope,
    topic,
    count(*) AS build_count,
    count(*) FILTER (fate = 'shown') AS shown_builds,
    count(*) FILTER (fate = 'too_late') AS too_late_builds,
    count(*) FILTER (fate = 'missed') AS missed_builds,
    count(*) FILTER (fate = 'waiting') AS waiting_builds,
    count(*) FILTER (is_recent) AS recent_builds,
    avg(greatest(epoch(picked_up - received_at), 0)) FILTER (is_recent) AS avg_wait_seconds,
    avg(greatest(epoch(visible - received_at), 0)) FILTER (is_recent) AS avg_latency_seconds,
    max(greatest(epoch(visible - received_at), 0)) FILTER (is_recent) AS max_latency_seconds,
    max(epoch(TIMESTAMP '2026-03-18 12:00:00' - received_at)) FILTER (fate = 'waiting') AS oldest_waiting_seconds,
    max(visible) FILTER (fate = 'shown') AS refreshed_at,
    CASE
        WHEN oldest_waiting_seconds > 300 THEN 'stale'
        WHEN scope = 'view' AND (refreshed_at >= TIMESTAMP '2026-03-18 11:55:00') IS NOT TRUE THEN 'stale'
        WHEN max_latency_seconds > 60 OR oldest_waiting_seconds > 60 THEN 'slow'
    END AS alert
FROM fates
GROUP BY ROLLUP (topic)
