WITH staged AS (
-- include staging_comics
),
sizes (model, materialized, rows_before, rows_after) AS (
    SELECT 'staging', 'view', NULL, count(*) FROM staged
    UNION ALL
    SELECT 'dim_comics', 'table', (SELECT count(*) FROM mart_comics), count(*) FROM staged
    UNION ALL
    SELECT 'dim_date', 'table', (SELECT count(*) FROM mart_dates), count(*)
    FROM (SELECT DISTINCT published_date FROM staged)
    UNION ALL
    SELECT 'fact', 'table', (SELECT count(*) FROM mart_facts), count(published_date) FROM staged
)
SELECT *,
    (SELECT min(published_date) FROM staged) AS first_date,
    (SELECT max(published_date) FROM staged) AS last_date
FROM sizes
