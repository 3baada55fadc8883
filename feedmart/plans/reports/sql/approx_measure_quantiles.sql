SELECT published_year, measure, count(*) AS value_count, quantile_disc(amount, 0.5) AS p50,
    quantile_disc(amount, 0.9) AS p90, quantile_disc(amount, 0.99) AS p99
FROM (
    SELECT published_year, unnest(['cost_euros', 'views', 'reviews']) AS measure,
        unnest([cost_euros::DOUBLE, views::DOUBLE, reviews::DOUBLE]) AS amount
    FROM mart_facts JOIN mart_dates USING (date_key)
)
WHERE amount IS NOT NULL
GROUP BY published_year, measure
