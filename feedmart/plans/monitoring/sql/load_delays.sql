WITH delays AS (
    SELECT published_date, date_trunc('month', inserted_at)::DATE AS load_month,
        (inserted_at::DATE - published_date)::INT AS days
    FROM (
-- include staging_comics
    )
    WHERE days IS NOT NULL
)
SELECT load_month, count(*) AS comics,
    -- The list holds the days until the next run, for Monday to Sunday.
    count(*) FILTER (days > [2, 1, 2, 1, 3, 2, 1][isodow(published_date)]) AS late_comics,
    median(days) AS median_days, quantile_disc(days, 0.9) AS p90_days, max(days) AS max_days
FROM delays
GROUP BY load_month
