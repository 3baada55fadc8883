SELECT
    CASE grouping(published_year, quarter, published_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    published_year, quarter, published_month, count(*) AS facts,
    sum(cost_euros)::BIGINT AS total_cost, sum(views)::BIGINT AS total_views,
    avg(reviews) AS avg_reviews
FROM mart_facts JOIN mart_dates USING (date_key)
GROUP BY ROLLUP (published_year, quarter, published_month)
HAVING count(*) > 0
