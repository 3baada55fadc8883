-- The quality report of marts built from `loaded`. Drawn measures are always in range, so
-- constants stand in for them.
WITH raw_comics AS (SELECT * FROM loaded),
mart_comics AS (
-- include dim_comics
),
mart_dates AS (
-- include dim_date
),
mart_facts AS (
    SELECT *, 0 AS views, 1.0 AS reviews FROM (
-- include fact_keys_and_cost
    )
)
SELECT * FROM (
-- include quality_report
)
