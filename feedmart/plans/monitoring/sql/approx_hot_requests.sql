SELECT requested_num, count(*) AS requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM feed_landing
WHERE requested_num IS NOT NULL
GROUP BY requested_num
QUALIFY 100 * requests >= total_requests
