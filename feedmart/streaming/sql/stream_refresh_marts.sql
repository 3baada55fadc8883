WITH loaded AS (
-- include stream_append_new
),
comics AS (
    WITH raw_comics AS (SELECT * FROM loaded)
-- include dim_comics
)
SELECT strftime(published_date, '%Y%m%d') AS date_key, published_date,
    dayname(published_date) AS day_name, count(*) AS comics, count(published_date) AS facts,
    coalesce(sum(5 * title_letter_count) FILTER (published_date IS NOT NULL), 0)::BIGINT
        AS total_cost
FROM comics
GROUP BY published_date
