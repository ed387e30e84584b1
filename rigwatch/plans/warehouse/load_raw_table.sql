WITH declared AS (
    SELECT
        column_name,
        (row_number() OVER ())::INTEGER AS position,
        CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(column_type, ' ', 1)) END AS data_type
    FROM (DESCRIBE SELECT * FROM fleet_events)
),
missing AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM fleet_events)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows
)
SELECT column_name, position, data_type, (SELECT count(*) FROM fleet_events) AS loaded_rows, null_rows
FROM declared JOIN missing USING (column_name)
