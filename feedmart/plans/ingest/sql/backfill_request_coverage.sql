WITH
-- include decoded_feed
, ranges AS (
    SELECT request_id, start_num AS low,
        coalesce(end_num, (SELECT max(num) FROM identified), 0) AS high
    FROM backfill_requests
),
unstored AS (SELECT num FROM identified EXCEPT SELECT num FROM raw_comics),
counted AS (
    SELECT request_id, CASE WHEN low <= high THEN high - low + 1 ELSE 0 END AS requested_ids,
        (SELECT count(*) FROM raw_comics WHERE num BETWEEN low AND high) AS stored_ids,
        (SELECT count(*) FROM unstored WHERE num BETWEEN low AND high) AS landed_ids
    FROM ranges
)
SELECT *, requested_ids - stored_ids - landed_ids AS unavailable_ids FROM counted
