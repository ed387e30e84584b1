-- The live keys of the store with their typed fields, which are null if missing or unreadable.
SELECT
    store_key,
    make_timestamp(epoch_us(written_at)) AS written_at,
    len(entries) AS entry_count,
    window_end,
    CASE WHEN regexp_full_match(builds, '[+-]?\d+') THEN try_cast(builds AS BIGINT) END AS build_count,
    CASE WHEN isfinite(try_cast(rate AS DOUBLE)) THEN try_cast(rate AS DOUBLE) END AS success_rate,
    CASE WHEN isfinite(try_cast(seconds AS DOUBLE)) THEN try_cast(seconds AS DOUBLE) END AS avg_duration_seconds
FROM (
    SELECT
        *,
        [e.field_text FOR e IN entries IF e.field_name = 'window_end'][-1] AS window_end,
        [e.field_text FOR e IN entries IF e.field_name = 'build_count'][-1] AS builds,
        [e.field_text FOR e IN entries IF e.field_name = 'success_rate'][-1] AS rate,
        [e.field_text FOR e IN entries IF e.field_name = 'avg_duration_seconds'][-1] AS seconds
    FROM live_hashes
    WHERE starts_with(store_key, 'live:build_health:')
)
