SELECT
    row_number() OVER (ORDER BY build_date) AS position,
    build_date::VARCHAR AS date,
    strftime(build_date, '%b %-d') AS day_label,
    count(*) AS build_count,
    count(*) FILTER (success) / count(*) AS success_rate
FROM {{stage_build_events}}
WHERE build_date >= DATE '2026-02-15'
GROUP BY build_date
