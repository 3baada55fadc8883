SELECT comic_id, published_date, DATE '2025-01-01' AS today
FROM mart_comics
WHERE published_date > today
