SELECT comic_id, max(views) AS views, max(reviews) AS reviews,
    rank() OVER (ORDER BY max(views) DESC) AS views_rank,
    rank() OVER (ORDER BY max(reviews) DESC) AS reviews_rank,
    cume_dist() OVER (ORDER BY max(views)) AS views_percentile
FROM mart_facts
WHERE comic_id IS NOT NULL AND views BETWEEN 0 AND 10000 AND reviews BETWEEN 1 AND 10
GROUP BY comic_id
