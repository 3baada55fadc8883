SELECT 'comic_id' AS column_name, fact_id, comic_id::VARCHAR AS missing_key
FROM mart_facts ANTI JOIN mart_comics USING (comic_id)
WHERE comic_id IS NOT NULL
UNION ALL
SELECT 'date_key', fact_id, date_key
FROM mart_facts ANTI JOIN mart_dates USING (date_key)
WHERE date_key IS NOT NULL
