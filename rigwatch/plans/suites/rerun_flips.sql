WITH runs AS (
    SELECT *, passed <> lag(passed) OVER (PARTITION BY build_event_id, suite ORDER BY timestamp, passed) AS flipped
    FROM (SELECT DISTINCT * FROM {{lake_events}})
    WHERE event_type = 'test_run'
        AND build_event_id IS NOT NULL AND suite IS NOT NULL AND timestamp IS NOT NULL AND passed IS NOT NULL
),
series AS (
    SELECT suite, count(*) AS run_count, count(*) FILTER (flipped) AS flips, count(*) FILTER (flaky) AS flagged
    FROM runs
    GROUP BY build_event_id, suite
)
SELECT
    suite,
    count(*) AS series_count,
    count(*) FILTER (run_count > 1) AS rerun_series,
    count(*) FILTER (flips > 0) AS flipping_series,
    sum(flips)::BIGINT AS flip_count,
    count(*) FILTER (flips > 0 AND flagged = 0) AS unflagged_series
FROM series
GROUP BY suite
