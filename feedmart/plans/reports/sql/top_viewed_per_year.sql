SELECT *, (SELECT min(title) FROM mart_comics c WHERE c.comic_id = winners.comic_id) AS title
FROM (
    SELECT published_year,
        (row_number() OVER (PARTITION BY published_year ORDER BY max(views) DESC, comic_id))::INT
            AS place,
        comic_id, max(views) AS views
    FROM mart_facts JOIN mart_dates USING (date_key)
    WHERE comic_id IS NOT NULL AND published_year IS NOT NULL AND views BETWEEN 0 AND 10000
    GROUP BY published_year, comic_id
) AS winners
WHERE place <= 10
