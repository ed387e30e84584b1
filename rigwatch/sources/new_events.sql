-- The landed events, with their times as zoneless UTC.
SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM landed_events
