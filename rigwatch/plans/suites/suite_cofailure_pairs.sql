WITH failures AS (
    SELECT build_event_id, suite, count(*) OVER (PARTITION BY suite) AS builds
    FROM {{stage_test_events}}
    WHERE NOT passed AND suite IS NOT NULL AND build_event_id IS NOT NULL
    GROUP BY build_event_id, suite
)
SELECT
    a.suite AS suite_a, b.suite AS suite_b, a.builds AS builds_a, b.builds AS builds_b,
    count(*) AS builds_both,
    count(*) / (a.builds + b.builds - count(*)) AS jaccard
FROM failures a JOIN failures b ON a.build_event_id = b.build_event_id AND a.suite < b.suite
GROUP BY a.suite, b.suite, a.builds, b.builds
