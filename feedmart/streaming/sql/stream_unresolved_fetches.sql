WITH
-- include decoded_feed
SELECT requested_num, count(DISTINCT arrival_seq) AS attempts, min(fetched_at) AS first_tried_at,
    max(fetched_at) AS last_tried_at,
    last(http_status ORDER BY fetched_at, arrival_seq) AS last_status
FROM responses
WHERE requested_num IS NOT NULL AND requested_num NOT IN (SELECT num FROM raw_comics)
GROUP BY requested_num
HAVING NOT bool_or(succeeded)
