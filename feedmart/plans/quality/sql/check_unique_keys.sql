SELECT model, column_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'staging', 'comic_id', num::VARCHAR FROM raw_comics
    UNION ALL SELECT 'dim_comics', 'comic_id', comic_id::VARCHAR FROM mart_comics
    UNION ALL SELECT 'dim_date', 'date_key', date_key FROM mart_dates
    UNION ALL SELECT 'dim_date', 'published_date', published_date::VARCHAR FROM mart_dates
    UNION ALL SELECT 'fact', 'fact_id', fact_id FROM mart_facts
) AS key_values (model, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
