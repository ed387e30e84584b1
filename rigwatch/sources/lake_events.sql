-- The lake, with its times as zoneless UTC.
SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM fleet_events
