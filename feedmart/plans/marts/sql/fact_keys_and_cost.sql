-- The fact table without its two drawn measures.
SELECT format('{}-{}', comic_id, strftime(published_date, '%Y%m%d')) AS fact_id, comic_id,
    strftime(published_date, '%Y%m%d') AS date_key, 5 * title_letter_count AS cost_euros
FROM (
-- include dim_comics
)
WHERE published_date IS NOT NULL
