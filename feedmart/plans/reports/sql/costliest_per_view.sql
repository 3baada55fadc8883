WITH totals AS (
    SELECT comic_id, sum(cost_euros)::BIGINT AS total_cost, sum(views)::BIGINT AS total_views,
        total_cost / total_views AS cost_per_view
    FROM mart_facts
    WHERE comic_id IS NOT NULL AND cost_euros IS NOT NULL AND views BETWEEN 1 AND 10000
    GROUP BY comic_id
)
SELECT (row_number() OVER (ORDER BY cost_per_view DESC, comic_id))::INT AS place, comic_id,
    (SELECT min(title) FROM mart_comics c WHERE c.comic_id = totals.comic_id) AS title,
    total_cost, total_views, cost_per_view
FROM totals
QUALIFY place <= 100
