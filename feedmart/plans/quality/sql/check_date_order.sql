SELECT comic_id AS num, published_date,
    lag(comic_id) OVER by_id AS previous_num,
    lag(published_date) OVER by_id AS previous_date,
    (previous_date - published_date)::INT AS days_back
FROM (
-- include staging_comics
)
WHERE published_date IS NOT NULL
WINDOW by_id AS (ORDER BY comic_id)
QUALIFY days_back > 0
