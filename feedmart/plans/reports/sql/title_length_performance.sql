SELECT floor(title_letter_count / 5)::BIGINT * 5 AS letters_from, count(*) AS facts,
    count(DISTINCT comic_id) AS comics, sum(cost_euros)::BIGINT AS total_cost,
    median(views::DOUBLE) AS median_views, avg(reviews) AS avg_reviews
FROM mart_facts JOIN mart_comics USING (comic_id)
GROUP BY letters_from
