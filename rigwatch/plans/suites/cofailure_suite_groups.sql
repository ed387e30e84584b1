WITH RECURSIVE suites AS (
    SELECT suite, count(DISTINCT build_event_id) AS failed_builds
    FROM {{stage_test_events}}
    WHERE NOT passed AND suite IS NOT NULL AND build_event_id IS NOT NULL
    GROUP BY suite
),
links AS (
    SELECT unnest([suite_a, suite_b]) AS one, unnest([suite_b, suite_a]) AS other
    FROM {{suite_cofailure_pairs}}
    WHERE builds_both >= 2 AND builds_both * 100 >= builds_a + builds_b - builds_both
),
reach AS (
    SELECT suite, suite AS reached FROM suites
    UNION
    SELECT suite, other FROM reach JOIN links ON one = reached
)
SELECT suite, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, failed_builds
FROM suites JOIN (SELECT suite, min(reached) AS group_id FROM reach GROUP BY suite) USING (suite)
