WITH
-- include decoded_feed
, due AS (
    -- The list holds the days until the next run, for Monday to Sunday.
    SELECT num, min(fetched_at)::DATE + [2, 1, 2, 1, 3, 2, 1][isodow(min(fetched_at))] AS run_date
    FROM identified
    GROUP BY num
),
days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
    FROM due
),
runs AS (
    SELECT day AS run_date,
        (SELECT coalesce(max(num), 0) FROM due WHERE due.run_date < day) AS mark_before
    FROM days
    WHERE isodow(day) IN (1, 3, 5)
)
SELECT run_date, mark_before, greatest(mark_before, max(num)) AS mark_after,
    count(*) FILTER (num > mark_before) AS loaded_ids,
    count(*) FILTER (num <= mark_before) AS skipped_ids
FROM runs LEFT JOIN due USING (run_date)
GROUP BY run_date, mark_before
