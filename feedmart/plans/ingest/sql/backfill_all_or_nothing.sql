WITH
-- include decoded_feed
, batches AS (
    SELECT request_id, requested_at, num, reason
    FROM backfill_requests
    LEFT JOIN first_copies ON num BETWEEN start_num AND coalesce(end_num, 9223372036854775807)
),
verdicts AS (
    SELECT request_id, count(num) AS fetched, count(reason) AS invalid FROM batches GROUP BY ALL
),
appended AS (
    SELECT request_id FROM batches JOIN verdicts USING (request_id)
    WHERE invalid = 0 AND num IS NOT NULL AND num NOT IN (SELECT num FROM raw_comics)
    QUALIFY row_number() OVER (PARTITION BY num ORDER BY requested_at, request_id) = 1
)
SELECT *, (SELECT count(*) FROM appended a WHERE a.request_id = v.request_id) AS inserted,
    CASE WHEN fetched = 0 THEN 'empty' WHEN invalid > 0 THEN 'failed' ELSE 'loaded' END AS status
FROM verdicts v
