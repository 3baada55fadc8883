WITH checks AS (
-- include check_list
),
violations AS (
    SELECT model, 'unique' AS check_name, column_name FROM (
-- include check_unique_keys
    ) UNION ALL SELECT model, 'not_null', column_name FROM (
-- include check_not_null_rows
    ) UNION ALL SELECT 'dim_date', 'accepted_values', column_name FROM (
-- include check_accepted_values
    ) UNION ALL SELECT 'fact', 'relationships', column_name FROM (
-- include check_relationships
    ) UNION ALL SELECT 'fact', 'reconciles', 'cost_euros' FROM (
-- include check_cost_reconciles
    ) UNION ALL SELECT 'dim_comics', 'not_future', 'published_date' FROM (
-- include check_no_future_date
    ) UNION ALL SELECT 'fact', 'in_range', 'reviews' FROM (
-- include check_reviews_range
    ) UNION ALL SELECT 'fact', 'in_range', 'views' FROM (
-- include check_views_range
    )
)
SELECT checks.*, count(violations.model) AS failures, count(violations.model) = 0 AS passed
FROM checks LEFT JOIN violations USING (model, check_name, column_name)
GROUP BY ALL
