WITH spent AS (
    SELECT date_trunc('month', published_date)::DATE AS month, sum(cost_euros) AS cost
    FROM mart_facts JOIN mart_dates USING (date_key)
    WHERE published_date < DATE '2025-01-01'
    GROUP BY month
),
history AS (
    SELECT month, coalesce(cost, 0) AS cost, row_number() OVER (ORDER BY month) AS place
    FROM (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM spent
    )
    LEFT JOIN spent USING (month)
),
line AS (
    SELECT unnest(generate_series(1, 12))::INT AS months_ahead, max(month) AS last_month,
        regr_intercept(cost, place) AS intercept, regr_slope(cost, place) AS slope,
        count(*)::INT AS history_months
    FROM history
)
SELECT months_ahead, (last_month + to_months(months_ahead))::DATE AS month_start,
    intercept + slope * (history_months + months_ahead) AS forecast_cost, history_months
FROM line
WHERE history_months >= 2
