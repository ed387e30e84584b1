WITH winners AS (
    FROM (SELECT *, false AS landed FROM {{lake_events}} UNION ALL SELECT *, true FROM {{new_events}})
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, landed
        ORDER BY
            timestamp DESC, event_type DESC, build_event_id DESC, platform DESC, hardware DESC, branch DESC,
            commit_sha DESC, suite DESC, duration_seconds DESC, queue_seconds DESC, success DESC, passed DESC,
            flaky DESC, signing_ok DESC, crash_on_test DESC
    ) = 1
),
target AS (SELECT * EXCLUDE (landed) FROM winners WHERE NOT landed),
changes AS (
    SELECT offered.*, if(target.event_id IS NULL, 'inserted', 'updated') AS action
    FROM (SELECT * EXCLUDE (landed) FROM winners WHERE landed EXCEPT FROM target) offered
    LEFT JOIN target ON target.event_id = offered.event_id
    WHERE coalesce(offered.timestamp, '-infinity') >= coalesce(target.timestamp, '-infinity')
)
FROM changes
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN changes USING (event_id)
