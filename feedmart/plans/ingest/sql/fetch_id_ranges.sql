WITH
-- include decoded_feed
, ranges AS (
    SELECT start_num, coalesce(end_num, (SELECT max(requested_num) FROM feed_landing)) AS end_num
    FROM backfill_requests
),
ids AS (
    SELECT DISTINCT start_num + unnest(generate_series(0, end_num - start_num)) AS num
    FROM ranges
    WHERE start_num <= end_num
),
answers AS (
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY requested_num ORDER BY arrival_seq) = 1
)
SELECT num, CASE WHEN succeeded THEN payload END AS payload,
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN NOT succeeded THEN 'bad_body'
    END AS error
FROM ids LEFT JOIN answers ON requested_num = num
