SELECT DISTINCT published_date, count(*) OVER (PARTITION BY published_date) AS facts,
    count(*) OVER recent AS facts_28d, (sum(views) OVER recent)::BIGINT AS views_28d,
    avg(reviews) OVER recent AS avg_reviews_28d
FROM mart_facts JOIN mart_dates USING (date_key)
WHERE published_date IS NOT NULL
WINDOW recent AS (ORDER BY published_date RANGE INTERVAL 27 DAYS PRECEDING)
