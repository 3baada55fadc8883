WITH
-- include decoded_feed
SELECT date_trunc('hour', fetched_at) AS window_start,
    date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS window_end,
    count(*) AS responses, count(*) FILTER (NOT succeeded) AS failures
FROM (SELECT DISTINCT * FROM responses)
GROUP BY window_start, window_end
HAVING 2 * failures >= count(*)
