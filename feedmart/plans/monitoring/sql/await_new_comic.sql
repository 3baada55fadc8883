WITH
-- include decoded_polls
, in_time AS (
    SELECT *, min(polled_at) OVER (PARTITION BY run_id) AS started_at
    FROM polls
    QUALIFY polled_at <= started_at + INTERVAL 24 HOURS
),
detected AS (
    SELECT *, min(polled_at) FILTER (hit) OVER (PARTITION BY run_id) AS detected_at FROM in_time
)
SELECT run_id, started_at, detected_at IS NOT NULL AS available, detected_at,
    count(*) FILTER (detected_at IS NULL OR polled_at <= detected_at) AS polls,
    date_sub('second', started_at, detected_at) AS wait_seconds
FROM detected
GROUP BY run_id, started_at, detected_at
