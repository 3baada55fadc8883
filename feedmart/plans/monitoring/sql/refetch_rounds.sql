WITH
-- include decoded_feed
, tries AS (
    SELECT succeeded, row_number() OVER by_time AS round_no,
        lead(arrival_seq) OVER by_time IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM responses)
    WHERE requested_num IS NOT NULL AND requested_num NOT IN (SELECT num FROM raw_comics)
    WINDOW by_time AS (PARTITION BY requested_num ORDER BY fetched_at, arrival_seq)
    QUALIFY sum(succeeded::INT) OVER by_time = succeeded::INT
)
SELECT round_no::INT AS round_no, count(*) AS attempted, count(*) FILTER (succeeded) AS recovered,
    count(*) FILTER (NOT succeeded AND is_last) AS given_up,
    count(*) FILTER (NOT succeeded AND NOT is_last) AS still_pending
FROM tries
GROUP BY round_no
