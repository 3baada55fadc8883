-- The facts after a scheduled refresh, without their two drawn measures.
WITH loaded AS (
-- include incremental_load
),
comics AS (
    WITH raw_comics AS (SELECT * FROM loaded)
-- include dim_comics
),
newest AS (
-- include latest_record
)
SELECT format('{}-{}', comic_id, strftime(published_date, '%Y%m%d')) AS fact_id, comic_id,
    strftime(published_date, '%Y%m%d') AS date_key, 5 * title_letter_count AS cost_euros,
    title, inserted_at, published_date, dayname(published_date) AS day_name
FROM comics
WHERE published_date IS NOT NULL AND (SELECT published_today FROM newest)
