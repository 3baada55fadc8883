WITH published AS (
    SELECT published_date AS day, count(*) AS comics FROM (
-- include staging_comics
    )
    WHERE published_date <= DATE '2025-01-01'
    GROUP BY day
),
calendar AS (
    SELECT day, isodow(day) IN (1, 3, 5) AS scheduled
    FROM (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM published
    )
)
SELECT year(day)::INT AS published_year, (count(*) FILTER (scheduled))::INT AS scheduled_days,
    (count(*) FILTER (scheduled AND comics IS NULL))::INT AS missed_days,
    (count(comics) FILTER (NOT scheduled))::INT AS extra_days,
    coalesce(sum(comics), 0)::BIGINT AS comics,
    coalesce(sum(comics) FILTER (NOT scheduled), 0)::BIGINT AS off_schedule_comics
FROM calendar LEFT JOIN published USING (day)
GROUP BY published_year
