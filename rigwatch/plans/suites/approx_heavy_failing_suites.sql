SELECT suite, platform, hardware, count(*) AS failed_runs, (sum(count(*)) OVER ())::BIGINT AS all_failed_runs
FROM {{stage_test_events}}
WHERE NOT passed
GROUP BY suite, platform, hardware
QUALIFY failed_runs * 200 >= all_failed_runs
