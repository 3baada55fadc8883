WITH required (model, row_key, cells) AS (
    SELECT 'staging', num::VARCHAR, to_json(struct_pack(comic_id := num, title)) FROM raw_comics
    UNION ALL
    SELECT 'dim_comics', comic_id::VARCHAR,
        to_json(struct_pack(comic_id, title, published_date, title_letter_count, inserted_at))
    FROM mart_comics
    UNION ALL SELECT 'dim_date', date_key, to_json(mart_dates) FROM mart_dates
    UNION ALL SELECT 'fact', fact_id, to_json(mart_facts) FROM mart_facts
)
SELECT model, column_name, row_key
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM required)
WHERE json_type(cells, column_name) = 'NULL'
