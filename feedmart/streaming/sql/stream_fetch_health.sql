WITH
-- include decoded_feed
SELECT window_start, window_start + INTERVAL 6 HOURS AS window_end, count(*) AS responses,
    count(*) FILTER (NOT succeeded) AS failures, avg((NOT succeeded)::INT) AS failure_rate
FROM (
    SELECT succeeded, date_trunc('hour', fetched_at) - to_hours(unnest(range(6))) AS window_start
    FROM (SELECT DISTINCT * FROM responses)
)
GROUP BY window_start
