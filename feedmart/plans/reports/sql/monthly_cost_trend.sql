WITH months AS (
    SELECT date_trunc('month', published_date)::DATE AS month_start, count(*) AS facts,
        coalesce(sum(cost_euros), 0)::BIGINT AS cost
    FROM mart_facts JOIN mart_dates USING (date_key)
    WHERE published_date IS NOT NULL
    GROUP BY month_start
)
SELECT m.*, (sum(m.cost) OVER (ORDER BY m.month_start))::BIGINT AS running_cost,
    p.cost AS prior_year_cost, (m.cost - p.cost) / nullif(p.cost, 0) AS year_change
FROM months m LEFT JOIN months p ON p.month_start + INTERVAL 1 YEAR = m.month_start
