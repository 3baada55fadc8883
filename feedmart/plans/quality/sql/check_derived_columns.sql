WITH compared (model, row_key, stored, expected) AS (
    SELECT 'dim_comics', stored.comic_id::VARCHAR, to_json(stored), to_json(derived)
    FROM (SELECT mart_comics AS stored,
-- include title_lengths
    FROM mart_comics) AS derived
    UNION ALL
    SELECT 'dim_date', stored.date_key, to_json(stored), to_json(derived)
    FROM (SELECT mart_dates AS stored,
-- include calendar_attributes
    FROM mart_dates) AS derived
)
SELECT model, row_key, column_name,
    stored ->> column_name AS stored_value, expected ->> column_name AS expected_value
FROM (SELECT *, unnest(json_keys(expected)) AS column_name FROM compared)
WHERE column_name <> 'stored' AND stored_value IS DISTINCT FROM expected_value
