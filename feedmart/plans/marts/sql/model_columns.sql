WITH staged AS (
-- include staging_comics
), comics AS (
-- include dim_comics
), days AS (
-- include dim_date
), facts AS (
    SELECT *, NULL::INTEGER AS views, NULL::DECIMAL(3, 1) AS reviews FROM (
-- include fact_keys_and_cost
    )
), declared AS (
-- include check_list
), described AS (
    SELECT 'raw' AS model, (SELECT count(*) FROM raw_comics) AS model_rows, row_number() OVER () AS column_no, *
    FROM (DESCRIBE FROM raw_comics)
    UNION ALL SELECT 'staging', (SELECT count(*) FROM staged), row_number() OVER (), * FROM (DESCRIBE FROM staged)
    UNION ALL SELECT 'dim_comics', (SELECT count(*) FROM comics), row_number() OVER (), * FROM (DESCRIBE FROM comics)
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM days), row_number() OVER (), * FROM (DESCRIBE FROM days)
    UNION ALL SELECT 'fact', (SELECT count(*) FROM facts), row_number() OVER (), * FROM (DESCRIBE FROM facts)
)
SELECT model, column_name, column_no::INTEGER AS column_no,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    if(model = 'staging', 'view', 'table') AS materialized, model_rows,
    string_agg(check_name, ',' ORDER BY check_name) AS checks
FROM described LEFT JOIN declared USING (model, column_name)
GROUP BY ALL
