SELECT
    branch,
    suite,
    count(*) AS run_count,
    count(*) FILTER (NOT passed) AS failed_runs,
    count(*) FILTER (flaky) AS flaky_runs,
    failed_runs / run_count AS failure_rate,
    max(if(branch = 'trunk', failure_rate, NULL)) OVER (PARTITION BY suite) AS trunk_failure_rate
FROM {{stage_test_events}} r
LEFT JOIN (SELECT event_id, min(branch) AS branch FROM {{stage_build_events}} GROUP BY event_id) b
    ON b.event_id = r.build_event_id
GROUP BY branch, suite
