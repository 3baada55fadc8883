WITH neighbours AS (
    SELECT published_date AS last_date, lead(published_date) OVER by_date AS next_date,
        max(comic_id) AS last_num, lead(min(comic_id)) OVER by_date AS next_num
    FROM (
-- include staging_comics
    )
    WHERE published_date <= DATE '2025-01-01'
    GROUP BY published_date
    WINDOW by_date AS (ORDER BY published_date)
)
SELECT last_date, next_date, (next_date - last_date)::INT AS days_apart,
    len([day FOR day IN range(last_date + 1, next_date, INTERVAL 1 DAY)
        IF isodow(day) IN (1, 3, 5)])::INT AS missed_runs,
    last_num, next_num
FROM neighbours
WHERE missed_runs > 0
