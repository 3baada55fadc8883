SELECT comic_id AS num, published_year AS year, published_month AS month, published_day AS day,
    CASE WHEN year IS NULL OR month IS NULL OR day IS NULL
        THEN 'missing_part' ELSE 'impossible_date' END AS reason
FROM (
-- include staging_comics
)
WHERE published_date IS NULL
