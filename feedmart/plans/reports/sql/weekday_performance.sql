SELECT day_name, is_weekend, count(*) AS facts, avg(cost_euros) AS avg_cost,
    avg(views) AS avg_views, avg(reviews) AS avg_reviews,
    sum(views) / nullif(sum(sum(views)) OVER (), 0) AS views_share
FROM mart_facts JOIN mart_dates USING (date_key)
GROUP BY day_name, is_weekend
