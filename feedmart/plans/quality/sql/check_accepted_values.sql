SELECT 'quarter' AS column_name, quarter AS bad_value, count(*) AS occurrences
FROM mart_dates
WHERE quarter NOT IN ('Q1', 'Q2', 'Q3', 'Q4')
GROUP BY quarter
